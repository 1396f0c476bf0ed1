import os
import shutil

import pytest
from dealflow.sources.tables import Tables, read_table


def land(df, folder, name):
    """One Parquet file in a landing folder."""
    df.coalesce(1).write.parquet(str(folder / f"_{name}"))
    part = next(p for p in (folder / f"_{name}").iterdir() if p.suffix == ".parquet")
    (folder / "files").mkdir(exist_ok=True)
    shutil.copyfile(part, folder / "files" / f"{name}.parquet")


@pytest.fixture
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_a_history_file_without_its_values_stops_the_job(spark, tables, tmp_path):
    (tmp_path / "history").mkdir()
    land(tables.deal_history.limit(5), tmp_path / "history", "good")
    land(tables.deal_history.limit(5).drop("value"), tmp_path / "history", "with-less")
    shutil.copytree(tmp_path / "history" / "files", tmp_path / "deal_history.parquet")
    history = read_table(spark, str(tmp_path), "deal_history")
    assert history.select("deal_id").count() == 10
    with pytest.raises(Exception, match="no column value in .*with-less"):
        history.select("value").collect()
