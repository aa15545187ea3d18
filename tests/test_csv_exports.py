"""Export CSV files read back into the landed-rows shape, exactly."""

import csv
import os

from lotline.sources.csv_exports import MISSING_TOKENS, header_names, read_export_files, write_report
from lotline.sources.landed import table_path


def test_header_names_keep_repeats_apart():
    assert header_names('a,b,"a",a') == ["a", "b", "a.1", "a.2"]


def test_round_trip_with_drifting_headers(spark, small_dir, tmp_path):
    src = spark.read.parquet(table_path(small_dir, "listing_rows")).toPandas()
    fields = [c for c in src.columns if c not in ("source_file", "line_no")]
    folder = tmp_path / "exports"
    folder.mkdir()
    expected, first_seen = {}, []
    for name, part in src.groupby("source_file"):
        part = part.sort_values("line_no")
        # Files of 2024 predate the association fee column, so their header lacks it.
        cols = [c for c in fields if not (c == "AssociationFee" and "_2024" in name)]
        first_seen += [c for c in cols if c not in first_seen]
        recs = [[None if v is None else str(v) for v in row] for row in part[cols].itertuples(index=False)]
        if name == min(src["source_file"]):
            # A made-up remark with a comma, doubled quotes and a line break.
            recs.append(["K-odd" if c == "ListingKey" else 'a, "b"\nc' if c == "PublicRemarks" else "NA"
                         for c in cols])
        with open(folder / name, "w", newline="") as f:
            w = csv.writer(f)
            w.writerow(cols)
            w.writerows([["" if v is None else v for v in r] for r in recs])
        for i, r in enumerate(recs, start=1):
            row = dict(zip(cols, r))
            expected[(name, i)] = tuple(None if row.get(c) in MISSING_TOKENS or row.get(c) is None else row[c]
                                        for c in fields)
    got_df = read_export_files(spark, str(folder))
    # Columns come in first-seen order over the files sorted by name.
    assert got_df.columns == ["source_file", "line_no", *first_seen]
    got = {(r["source_file"], r["line_no"]): tuple(r[c] for c in fields) for r in got_df.collect()}
    assert got == expected
    some = read_export_files(spark, str(folder), ["AssociationFee", "City", "NoSuchColumn"])
    assert some.columns == ["source_file", "line_no", "AssociationFee", "City", "NoSuchColumn"]
    at = {c: fields.index(c) for c in ("AssociationFee", "City")}
    assert {(r.source_file, r.line_no): (r.AssociationFee, r.City, r.NoSuchColumn) for r in some.collect()} == {
        k: (v[at["AssociationFee"]], v[at["City"]], None) for k, v in expected.items()}


def test_a_repeated_column_is_read_apart(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b,a\n1,"x\n""y""",2\n')
    assert [tuple(r) for r in read_export_files(spark, str(tmp_path)).collect()] == [("x.csv", 1, "1", 'x\n"y"', "2")]


def test_report_sink_writes_one_sorted_file(spark, tmp_path):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n int, s string").repartition(3)
    out = str(tmp_path / "report")
    write_report(df, out, ["n"])
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as f:
        assert f.read().splitlines() == ["n,s", "1,a", "2,b", "3,c"]
