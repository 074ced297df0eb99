"""Run the README's Python examples in order in a shared namespace."""

import re
from pathlib import Path

from longshore.sources.tables import read_table


def test_readme_examples_run(spark, data_dir, tmp_path):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    namespace = {
        name: read_table(spark, data_dir, name) for name in ("accounts", "postings")
    }
    namespace["spark"] = spark
    read_table(spark, data_dir, "topic_records").write.parquet(str(tmp_path / "inbox"))
    for example in re.findall(r"(?s)```python\n(.*?)```", readme):
        exec(example.replace("hdfs://", str(tmp_path)), namespace)
    assert (
        namespace["same_rows"].count()
        == namespace["per_segment"].rows
        == namespace["result"].rows_loaded
    )
    assert namespace["warehouse"].read("payments").count() > 0
