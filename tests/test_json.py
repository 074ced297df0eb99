"""Tests for strict JSON parsing and schema inference. The malformed messages are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore import SchemaMismatchError
from longshore.functions import json_nodes
from longshore.loading.json_tables import load_json
from longshore.loading.quarantine import read_rejects
from longshore.operators import json_rows, json_schema
from longshore.operators.json_rows import describe_json_table, json_key, validate_json
from longshore.operators.json_schema import infer_fields, detect_schema_drift
from longshore.plans.messages import json_inferred_batch_load
from longshore.plans.streams import stream_schema_evolution
from longshore.records import RECORD_SCHEMA
from tests.building import EDGE_CASE_STRINGS, make_df, get_physical_plan
from tests.comparison import collect_sorted_rows

PAYMENT_SCHEMA = "id bigint, amount double, name string"


def messages(spark, *payloads):
    return make_df(spark, "msg_value string", *payloads)


def screen_payloads(spark, schema, *payloads):
    return validate_json(messages(spark, *payloads), StructType.fromDDL(schema))


def mutated_messages():
    rng, payloads = random.Random(3), []
    for _ in range(4000):
        chars = list('{"a":[1,{"b":"x\\\\"}],"c\\"d":-1.5e3,"e":"\\"",\n"f":true}')
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 2)] = rng.choice(["", *'"\\{}[],: \n0'])
        payloads.append("".join(chars))
    return payloads


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    expected = {
        "{}": (None, None, None),
        ' {\n"name": " a ", "amount": 2, "id": -0}\r\n': (0, 2.0, " a "),
        '{"id":"x","id":7,"Amount":1,"name":"a","name":null}': (7, None, None),
        '{"\\u0069d":9223372036854775807,"amount":1e999}': (
            2**63 - 1,
            float("inf"),
            None,
        ),
        '{"name":{"a": [1, "x\\"y"]},"end":""}': (None, None, '{"a":[1,"x\\"y"]}'),
        '{"name":12}': (None, None, "12"),
    }
    expected |= {
        json.dumps({"name": text}): (None, None, text) for text in EDGE_CASE_STRINGS
    }
    assert screen_payloads(spark, PAYMENT_SCHEMA, *expected).accepted.collect() == list(
        expected.values()
    )


def test_invalid_messages_are_rejected_with_first_error(spark):
    payloads_by_reason = {
        "empty": [None, "", " \t\r\n"],
        "malformed": [
            *(
                "oops",
                '{"id":1',
                '{"id":1} x',
                "{}{}",
                "{},{}",
                '{},{"end":""}]}',
                "{'id':1}",
            ),
            *('],"values":[{"id":5}', '{}],"error":null,"values":[{}'),
            *(
                '{"id":01}',
                '{"id":1,}',
                '{"amount":NaN}',
                '{"name":"a\n}',
                '{"x":"\\q"}',
                "\u00a0",
            ),
        ],
        "not_object": ["null", "7", '"{}"', "[]", '[{"id":1}]', "true"],
        "bad_id": [
            *('{"id":"1"}', '{"id":1.0}', '{"id":1e2}'),
            '{"id":9223372036854775808,"amount":[]}',
        ],
        "bad_amount": [
            '{"amount":"1.5"}',
            '{"amount":"NaN"}',
            '{"amount":1,"amount":true}',
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    result = screen_payloads(spark, PAYMENT_SCHEMA, *expected)
    assert dict(result.rejected.collect()) == expected
    assert result.accepted.isEmpty()


def test_well_formedness_matches_strict_parser_on_mutated_messages(spark):
    def get_keys(payload):
        try:
            value = json.loads(payload)
        except ValueError:
            return None
        return sorted(value) if isinstance(value, dict) else None

    payload_col = F.col("msg_value")
    payloads = mutated_messages()
    parsed_df = messages(spark, *payloads).select(
        json_nodes.parse_keys(payload_col),
        json_nodes.parse_object(payload_col, ["e"]).isNotNull(),
    )
    assert parsed_df.collect() == [
        (get_keys(text), get_keys(text) is not None) for text in payloads
    ]


def test_fast_path_parsing_matches_slow_path(spark, monkeypatch):
    values = [
        "1",
        "-0",
        "2147483648",
        "1.0",
        "1e999",
        '"1"',
        '""',
        '"NaN"',
        "true",
        "[]",
        "{}",
    ]
    values += [f"[{value}]" for value in values] + [
        f'{{"b":{value}}}' for value in values
    ]
    payloads = [f'{{"{key}":{value}}}' for key in "aefilxs" for value in values]
    payloads += mutated_messages()
    schema = """
        a array<string>, e string, f boolean, i int, l array<long>, x double, s struct<b:long>
    """
    fast_path_rows = screen_payloads(spark, schema, *payloads).rows.collect()
    monkeypatch.setattr(json_rows, "_STRICTLY_PARSED", ())
    assert fast_path_rows == screen_payloads(spark, schema, *payloads).rows.collect()


def test_outline_preserves_keys_types_and_syntax_errors(spark):
    def get_structure(payload):
        def to_types(value):
            if isinstance(value, dict):
                return {key: to_types(child) for key, child in value.items()}
            if isinstance(value, list):
                return list(map(to_types, value))
            overflows_bigint = isinstance(value, int) and not -(2**63) <= value < 2**63
            return value if overflows_bigint else type(value)

        try:
            return to_types(json.loads(payload))
        except ValueError:
            return "malformed"

    numbers = [
        "01",
        "-12.0050e+07",
        *(str(s * 2**63 + d) for s in (1, -1) for d in (-1, 0)),
    ]
    payloads = [*mutated_messages(), *(f'{{"k7" : {number}}}' for number in numbers)]
    outlines = (
        messages(spark, *payloads)
        .select(json_nodes.outline(F.col("msg_value")))
        .collect()
    )
    assert [get_structure(text) for (text,) in outlines] == list(
        map(get_structure, payloads)
    )
    assert ('{"k7" : -0.0e+07}',) in outlines


def test_type_mismatch_at_any_depth_rejects_message(spark):
    valid = '{"device":{"os":7,"build":"x","build":2},"sizes":[1,null]}'
    invalid = [
        '{"device":"{}"}',
        '{"device":{"build":"2"}}',
        '{"sizes":[1,"2"]}',
        '{"sizes":"[]"}',
    ]
    result = screen_payloads(
        spark, "device struct<os:string,build:long>, sizes array<int>", valid, *invalid
    )
    assert result.accepted.collect() == [(("7", 2), [1, None])]
    reasons = [row.reason for row in result.rejected.collect()]
    assert reasons == ["bad_device"] * 2 + ["bad_sizes"] * 2


def test_parsing_plan_has_no_python_udf(spark, data_dir):
    records_df = spark.read.parquet(f"{data_dir}/topic_records.parquet")
    assert "Python" not in get_physical_plan(
        validate_json(records_df, StructType.fromDDL(PAYMENT_SCHEMA)).rows
    )


def test_infers_type_of_each_path_from_all_values(spark):
    records_df = messages(
        spark,
        '{"n":1,"big":1,"mix":{"hidden":1},"a.b":{"x[":[[1,null],[]]},"none":null,"e":[]}',
        '{"n":1,"big":1,"mix":{"hidden":1},"a.b":{"x[":[[1,null],[]]},"none":null,"e":[]}',
        '{"n":"x","n":2.0,"big":99999999999999999999,"mix":[1],"N":true}',
        "[1]",
        None,
    )
    assert collect_sorted_rows(infer_fields(records_df)) == [
        ("N", "boolean", 1),
        (r"a\.b", "struct", 2),
        (r"a\.b.x\[", "array", 2),
        (r"a\.b.x\[[]", "array", 4),
        (r"a\.b.x\[[][]", "bigint", 2),
        ("big", "decimal", 3),
        ("e", "array", 2),
        ("mix", "string", 3),
        ("n", "double", 3),
        ("none", "string", 0),
    ]


def test_edge_case_keys_and_values_map_to_columns(spark, warehouse):
    keys = [*EDGE_CASE_STRINGS, "amount", "Amount", "_reject", "load__token"]
    message = {key: index for index, key in enumerate(keys)}
    message |= {
        "huge": 10**40,
        "wide": 10**30,
        "bare": {},
        "deep": [{"K": 1, "k": "x"}],
    }
    load_json(messages(spark, json.dumps(message), "{}"), warehouse, "t")
    fields = {
        row.field_name: row
        for row in describe_json_table(warehouse.read("t")).collect()
    }
    assert list(fields) == sorted(message)
    assert {(row.filled_rows, row.null_rows) for row in fields.values()} == {(1, 1)}
    data_types = [fields[key].data_type for key in ("huge", "wide", "bare", "deep")]
    assert data_types == ["decimal", "decimal", "struct", "array"]
    assert fields["huge"].number_total == 1e40
    assert warehouse.read("t").filter("deep IS NOT NULL").first().deep == [(1, "x")]


def test_later_batches_match_columns_by_name_and_apply_new_keys_policy(
    spark, warehouse
):
    load_json(messages(spark, '{"id":1,"inner":{"A":1}}'), warehouse, "t")
    next_batch_df = messages(
        spark, '{"extra":true,"inner":{"A":2},"id":2}', '{"id":"x"}'
    )
    with pytest.raises(SchemaMismatchError, match="extra"):
        load_json(next_batch_df, warehouse, "t")
    with pytest.raises(SchemaMismatchError, match="inner.b"):
        load_json(messages(spark, '{"inner":{"b":1}}'), warehouse, "t", new_keys="add")
    load_json(next_batch_df, warehouse, "t", new_keys="drop")
    load_json(next_batch_df, warehouse, "t", new_keys="add")
    assert list(map(json_key, warehouse.schema("t"))) == ["id", "inner", "extra"]
    assert collect_sorted_rows(warehouse.read("t")) == [
        (1, (1,), None),
        (2, (2,), None),
        (2, (2,), True),
    ]
    assert (
        collect_sorted_rows(read_rejects(warehouse, "t"))
        == [('{"id":"x"}', "bad_id")] * 2
    )


def test_widen_adds_typed_column_for_incompatible_values(spark, warehouse):
    for fee in ("1", "null", "1.5", "2", '"free"', "2.5"):
        load_json(messages(spark, f'{{"fee":{fee}}}'), warehouse, "t", new_keys="widen")
    assert warehouse.schema("t").names == ["fee", "fee__double", "fee__string"]
    stored = [
        {value for value in row if value is not None}
        for row in collect_sorted_rows(warehouse.read("t"))
    ]
    assert stored == [set(), {"free"}, {1.5}, {2.5}, {1}, {2}]
    assert warehouse.read("t").filter("fee = 2").first() == (2, None, None)


def test_empty_objects_load_before_any_key_is_known(spark, warehouse):
    assert load_json(messages(spark, "{}", "x"), warehouse, "t").loaded.rows_loaded == 1
    load_json(messages(spark, '{"a":1}'), warehouse, "t", new_keys="add")
    fields_df = describe_json_table(warehouse.read("t"))
    assert collect_sorted_rows(
        fields_df.select("field_name", "filled_rows", "null_rows")
    ) == [("a", 1, 1)]


def test_widen_keeps_compatible_values_in_original_column(spark, warehouse):
    batches = [
        ['{"id":1,"amount":1.5,"at":{"x":1}}', '{"id":2,"amount":2}', '{"id":"3"}'],
        [
            '{"id":4,"amount":"7"}',
            '{"id":5.5,"amount":3,"at":{"x":2}}',
            '{"at":{"x":3,"y":1.10}}',
        ],
        [f'{{"id":{10**20}}}', f'{{"id":{10**40}}}', '{"id":6}'],
    ]
    for batch in batches:
        load_json(messages(spark, *batch), warehouse, "t", new_keys="widen")
    stored = warehouse.read("t").toArrow().to_pydict()
    non_null = {
        name: sorted(filter(None, values), key=str) for name, values in stored.items()
    }
    assert non_null == {
        "id": [1, 2, 4, 6],
        "id__decimal": [10**20],
        "id__double": [5.5],
        "id__string": [str(10**40), "3"],
        "amount": [1.5, 2, 3],
        "amount__string": ["7"],
        "at": [{"x": 1}, {"x": 2}],
        "at__string": ['{"x":3,"y":1.10}'],
    }


def test_numbers_are_parsed_losslessly_or_rejected(spark):
    numbers = ["12345678901234567890.123456789", "1e999", "1e-999", "-0", "1.50"]
    texts = [*numbers, '[1.10,{"a":1E2,"b":"#1"}]']
    payloads = [f'{{"name":{text},"tags":[{text}]}}' for text in texts]
    actual = screen_payloads(
        spark, "name string, tags array<string>", *payloads
    ).accepted.collect()
    assert actual == [(text, [text]) for text in texts]

    amounts = [
        "12345678901234567.89",
        "1.2500",
        "125e-2",
        "0.0e-7",
        "1.255",
        "1e-999",
        "1e18",
    ]
    result = screen_payloads(
        spark, "amount decimal(20,2)", *(f'{{"amount":{a}}}' for a in amounts)
    )
    assert [row.amount for row in result.accepted.collect()] == list(
        map(Decimal, amounts[:4])
    )
    assert result.rejected.count() == 3


def test_oversized_objects_load_as_strings_without_affecting_other_records(
    spark, warehouse
):
    wide = json.dumps({f"k{n}": n for n in range(10_001)}, separators=(",", ":"))
    deep = '{"a":' * 100 + "1" + "}" * 100
    records_df = messages(
        spark, '{"id":1}', f'{{"id":2,"wide":{wide},"deep":{deep}}}', wide
    )
    load_json(records_df, warehouse, "t")
    expected = [(None, 1, None, None), (deep, 2, wide, None), (None, None, None, wide)]
    assert Counter(collect_sorted_rows(warehouse.read("t"))) == Counter(expected)
    assert read_rejects(warehouse, "t").isEmpty()


def test_keys_beyond_column_limit_load_into_overflow_column(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(json_schema, "MAX_COLUMNS", 3)
    edge_case = '{"[d\\"]":"[6]\\n","overflow__":[1.10,{"x":"#1"}],"e":null}'
    for batch in (
        ['{"b":1,"c":2}', '{"b":3}', '{"c":4}', '{"a":5}'],
        [edge_case, '{"b":7,"a":8}', "x"],
    ):
        load_json(messages(spark, *batch), warehouse, "t", new_keys="add")
    load_json(
        messages(spark, '{"b":9,"overflow__":1}'), warehouse, "t", new_keys="drop"
    )
    expected = [(1, 2, None), (3, None, None), (None, 4, None), (None, None, '{"a":5}')]
    expected += [(None, None, edge_case), (7, None, '{"a":8}'), (9, None, None)]
    assert Counter(collect_sorted_rows(warehouse.read("t"))) == Counter(expected)
    assert collect_sorted_rows(read_rejects(warehouse, "t")) == [("x", "malformed")]
    assert ("a", 3, "bigint", 2, 5, 13.0) in describe_json_table(
        warehouse.read("t")
    ).collect()


def test_incompatible_value_loads_into_overflow_at_column_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(json_schema, "MAX_COLUMNS", 2)
    for batch in (['{"fee":1}'], ['{"fee":"free"}', '{"fee":2}', '{"fee":null}']):
        load_json(messages(spark, *batch), warehouse, "t", new_keys="widen")
    assert sorted(describe_json_table(warehouse.read("t")).collect()) == [
        ("fee", 1, "bigint", 2, 2, 3.0),
        ("fee", 2, "string", 1, 3, None),
    ]


def test_new_keys_load_after_first_message_reaches_column_limit(spark, warehouse):
    wide = json.dumps({f"k{n}": n for n in range(json_schema.MAX_COLUMNS)})
    for payload in (wide, '{"fee":2,"k5":1}'):
        load_json(messages(spark, payload), warehouse, "t", new_keys="add")
    fields = describe_json_table(warehouse.read("t")).drop("ordinal").collect()
    assert len(fields) == json_schema.MAX_COLUMNS + 1
    assert {("fee", "bigint", 1, 1, 2.0), ("k5", "bigint", 2, 0, 6.0)} <= set(fields)


def test_jobs_report_keys_beyond_column_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_schema, "MAX_COLUMNS", 3)
    records = [
        (topic, 0, n, datetime(2025, 6, 1 + n), None, f'{{"z":1,"k{n}":{n}}}')
        for topic in ("payments", "refunds")
        for n in range(4)
    ]
    make_df(spark, RECORD_SCHEMA, *records).write.parquet(
        str(tmp_path / "topic_records.parquet")
    )
    expected_fields = [(f"k{n}", n + 1, "bigint", 1, n) for n in range(4)] + [
        ("z", 5, "bigint", 4, 4)
    ]
    assert (
        sorted(json_inferred_batch_load(spark, str(tmp_path)).collect())
        == expected_fields
    )
    expected_counts = [(f"k{n}", 1, 3) for n in range(4)] + [("z", 4, 0)]
    assert (
        sorted(stream_schema_evolution(spark, str(tmp_path)).collect())
        == expected_counts
    )


def test_inference_job_count_is_independent_of_nesting_depth(spark):
    def count_jobs_and_paths(depth):
        sc = spark.sparkContext
        job_group = f"depth-{depth}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        paths = infer_fields(
            messages(spark, '{"a":' * depth + "1" + "}" * depth)
        ).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group)), len(paths)

    flat_job_count, _ = count_jobs_and_paths(1)
    assert count_jobs_and_paths(100) == (flat_job_count, 100)


def test_schema_versions_are_numbered_by_first_arrival(spark):
    early = datetime(2025, 6, 1)
    late = datetime(2025, 6, 2)
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        ("t", 1, 0, early, None, '{"b":1,"A":null}'),
        ("t", 0, 9, early, None, '{"b":1,"a":2,"b":3}'),
        ("t", 0, 1, late, None, '{ "a":1, "b":2 }'),
        ("t", 0, 2, late, None, "{}"),
        ("t", 0, 0, early, None, "broken"),
    )
    assert collect_sorted_rows(detect_schema_drift(records_df)) == [
        ("t", 1, ["a", "b"], [], [], 2, early, late),
        ("t", 2, ["A", "b"], ["A"], ["a"], 1, early, early),
        ("t", 3, [], [], ["a", "b"], 1, late, late),
    ]
