"""CSV files give back every text as it was."""

from babeltide.sources.csvio import read_csv, write_csv


def test_nulls_blanks_and_markers_stay_apart(spark, tmp_path):
    texts = [None, "", " ", "\ue000", "\ue000\ue000", "\ue000a", "\ue000\n", 'a "b",\r\nc\\']
    schema = "id long, text string"
    write_csv(spark.createDataFrame(list(enumerate(texts)), schema), str(tmp_path / "csv"))
    found = read_csv(spark, str(tmp_path / "csv"), schema).orderBy("id").collect()
    assert [r["text"] for r in found] == texts
