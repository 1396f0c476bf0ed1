import os

import pytest
from pyspark.sql import functions as F

from dealflow.sources.crm import callback_pipeline, stage_dimension
from dealflow.sources.tables import Tables


def test_table_order_does_not_depend_on_file_sizes(spark, data_root, tmp_path):
    whole = Tables(spark, os.path.join(data_root, "sf0.001")).pipelines
    rows = sorted(whole.collect(), key=lambda r: r.pipeline_pos.row_index)
    for i, row in enumerate(rows):
        spark.createDataFrame([row], whole.schema).drop("pipeline_pos").coalesce(1).write.parquet(str(tmp_path / f"one{i}"))
        part = next(p for p in (tmp_path / f"one{i}").iterdir() if p.suffix == ".parquet")
        (tmp_path / "pipelines.parquet").mkdir(exist_ok=True)
        (tmp_path / "pipelines.parquet" / f"{i}.parquet").write_bytes(part.read_bytes())
    split = Tables(spark, str(tmp_path)).pipelines
    assert callback_pipeline(split).collect() == callback_pipeline(whole).collect()
    assert sorted(stage_dimension(split).collect(), key=str) == sorted(stage_dimension(whole).collect(), key=str)


def test_a_table_without_a_declared_column_stops_the_job(spark, data_root, tmp_path):
    deals = spark.read.parquet(os.path.join(data_root, "sf0.001", "deals.parquet"))
    deals.withColumnRenamed("properties", "props").write.parquet(str(tmp_path / "deals.parquet"))
    with pytest.raises(ValueError, match="properties"):
        Tables(spark, str(tmp_path)).deals.select(F.count("*")).collect()
