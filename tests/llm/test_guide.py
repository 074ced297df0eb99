"""Run the examples in the subpackage's README verbatim and in order."""

import re
from pathlib import Path

from longshore import llm
from longshore.llm.__main__ import main
from longshore.sources.tables import read_table
from tests.llm.test_tokens import tokenizer_path


def test_readme_examples_run(spark, data_dir, tmp_path):
    readme = (Path(llm.__file__).parent / "README.md").read_text()
    namespace = {"spark": spark, "tokenizer_file": tokenizer_path()}
    for name in ("documents", "labels", "benchmark"):
        namespace[name] = read_table(spark, data_dir, name)
    for example in re.findall(r"(?s)```python\n(.*?)```", readme):
        exec(example.replace("hdfs://", str(tmp_path)), namespace)
    assert namespace["tokens"].count() == namespace["mix"].count() > 0


def test_job_runs_from_cli(spark, data_dir, tmp_path):
    main(["line_quality_report", data_dir, str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert report_df.count() == read_table(spark, data_dir, "documents").count()
