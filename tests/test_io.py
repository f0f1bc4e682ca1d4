"""Sinks: CSV export round trip and table replacement."""

from ratinglens.sources import sinks


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up titles exercising commas, quotes, accents, outer spaces and an empty title.
    data = [(0, "Beta, The (Bêta) ", 1, 6), (1, 'Say "Hi" ', 2, 6), (2, "  padded\t", 3, 6),
            (3, "", 4, 6), (4, None, 5, 6)]
    schema = "position int, title string, movie_id long, user_id long"
    df = spark.createDataFrame(data, schema)
    path = str(tmp_path / "export")
    sinks.export_csv(df, path)
    back = sorted(tuple(r) for r in sinks.read_csv_export(spark, path, schema).collect())
    assert back == sorted(data)
    header = [p for p in (tmp_path / "export").iterdir() if p.name.endswith(".csv")]
    assert any(h.read_text(encoding="utf-8").startswith("position,title,movie_id,user_id") for h in header)


def test_replace_table_does_not_append(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5)
    sinks.replace_table(df, path)
    assert sinks.replace_table(df, path).count() == 5
