"""Filter fields missing from served rows, and what fills them."""

from lotline.operators.filters import field_fills, field_votes, filled_rows
from lotline.plans import queries

FIELDS = ["City", "PostalCode"]


def test_most_versions_decide(spark):
    # Made-up versions: one line twice, a tie, and a value that is none.
    lines = [("sold", "a", 1, "K1", "Rome", None), ("sold", "a", 1, "K1", "Rome", None), ("listing", "b", 1, " K1", " Oslo ", "0100"),
             ("listing", "b", 2, "K1", "Oslo", "0100"), ("listing", "b", 3, "K2", "b", " "), ("listing", "b", 4, "K2", "B", "Unknown"),
             ("listing", "b", 5, None, "Bern", "3000")]
    votes = field_votes(spark.createDataFrame(lines, "kind string, source_file string, line_no long, ListingKey string, City string, PostalCode string"), FIELDS)
    served = spark.createDataFrame([("sold", 1, "K1", None, "7"), ("sold", 2, "K2 ", " ", None), ("sold", 3, None, None, "1"), ("sold", 4, "K1", "x", "y")],
                                   "kind string, src_pos long, ListingKey string, City string, PostalCode string")
    fills = field_fills(served, votes, FIELDS)
    assert {tuple(r)[1:] for r in fills.collect()} == {(1, "City", "Oslo", 2), (2, "City", "B", 1), (2, "PostalCode", None, 0), (3, "City", None, 0)}
    assert {tuple(r)[1:] for r in filled_rows(served, fills, FIELDS).collect()} == {
        (1, "K1", "Oslo", "7"), (2, "K2 ", "B", None), (3, None, None, "1"), (4, "K1", "x", "y")}


def test_gaps_and_fills_agree(spark, small_dir):
    gaps = {(r.kind, r.field): r for r in queries.filter_field_gaps(spark, small_dir).collect()}
    fills = {(r.kind, r.field): r["count"] for r in queries.fill_filter_fields(spark, small_dir).groupBy("kind", "field").count().collect()}
    assert len(gaps) == 8 and {k: r.missing_rows for k, r in gaps.items() if r.missing_rows} == fills
    served = {r.kind: r.served_rows for r in queries.serving_audit(spark, small_dir).collect()}
    assert all(r.served_rows == served[r.kind] for r in gaps.values())
