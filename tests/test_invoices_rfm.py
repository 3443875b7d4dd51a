import datetime as dt


from retainkit.operators.categories import collapse_rare, top_categories
from retainkit.operators.invoices import clean_invoice_lines, kept_lines_by_prefix, positive_line_totals
from retainkit.operators.rfm import modal_country, rfm_table, snapshot_frame

SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID double, Country string"
)


def lines(spark, rows):
    """Invoice lines built by each test (made up, with odd rows on purpose)."""
    return spark.createDataFrame(rows, SCHEMA)


def t(*parts):
    return dt.datetime(*parts)


def test_clean_lines_filters(spark):
    rows = [
        ("1", "A", None, 1, t(2011, 1, 1), 2.5, 1.0, "X"),    # kept
        ("2", "A", None, 0, t(2011, 1, 1), 2.5, 1.0, "X"),    # zero quantity
        ("3", "A", None, -1, t(2011, 1, 1), 2.5, 1.0, "X"),   # negative quantity
        ("4", "A", None, 1, t(2011, 1, 1), 0.0, 1.0, "X"),    # zero price
        ("5", "A", None, None, t(2011, 1, 1), 1.0, 1.0, "X"), # null quantity
        ("C6", "A", None, 1, t(2011, 1, 1), 1.0, 1.0, "X"),   # cancellation
        ("c7", "A", None, 1, t(2011, 1, 1), 1.0, 1.0, "X"),   # lower-case c is kept
        (None, "A", None, 1, t(2011, 1, 1), 1.0, 1.0, "X"),   # null invoice is kept
        ("8", "A", None, 1, t(2011, 1, 1), 1.0, None, "X"),   # no customer
        ("A9", "B", None, 1, t(2011, 1, 1), -5.0, 1.0, "X"),  # adjustment
        ("1", "A", None, 1, t(2011, 1, 1), 2.5, 1.0, "X"),    # repeated line counts again
    ]
    out = clean_invoice_lines(lines(spark, rows)).collect()
    assert sorted((r.InvoiceNo or "") for r in out) == ["", "1", "1", "c7"]
    assert all(r.CustomerID == 1 and isinstance(r.CustomerID, int) for r in out)
    assert [r.TotalPrice for r in out if r.InvoiceNo == "1"] == [2.5, 2.5]


def test_prefix_counts_and_positive_totals(spark):
    rows = [
        ("536365", "A", None, 2, t(2011, 1, 1), 1.5, 1.0, "X"),
        ("C1", "A", None, -2, t(2011, 1, 1), 1.5, 1.0, "X"),
        ("A2", "B", None, 1, t(2011, 1, 1), -3.0, None, "X"),
        ("x3", "A", None, 1, t(2011, 1, 1), 1.0, None, "X"),
        (None, "A", None, 1, t(2011, 1, 1), 1.0, None, "X"),
    ]
    got = {r.prefix: r.lines for r in kept_lines_by_prefix(lines(spark, rows)).collect()}
    assert got == {"digit": 1, "A": 1, "other": 1, None: 1}
    tot = positive_line_totals(lines(spark, rows)).first()
    assert (tot.lines, tot.units, tot.revenue) == (3, 4, 5.0)


def test_snapshot_and_recency_are_whole_24h_periods(spark):
    rows = [
        ("1", "A", None, 1, t(2011, 12, 9, 8, 0), 1.0, 1.0, "X"),
        ("2", "A", None, 1, t(2011, 12, 8, 9, 0), 1.0, 2.0, "X"),
        ("3", "B", None, 1, t(2011, 9, 10, 8, 0), 1.0, 3.0, "X"),   # exactly 91 days before the snapshot
        ("4", "B", None, 1, t(2011, 9, 11, 8, 0), 1.0, 4.0, "X"),   # exactly 90 days
    ]
    clean = clean_invoice_lines(lines(spark, rows))
    assert snapshot_frame(clean).first().snapshot == t(2011, 12, 10, 8, 0)
    got = {r.CustomerID: r for r in rfm_table(clean).collect()}
    assert got[1].Recency == 1 and got[2].Recency == 1  # 23 hours is under one day: floor then at least 1
    assert (got[3].Recency, got[3].Churn) == (91, 1)
    assert (got[4].Recency, got[4].Churn) == (90, 0)


def test_rfm_figures(spark):
    rows = [
        ("10", "P1", None, 2, t(2011, 1, 1), 1.0, 7.0, "B"),
        ("10", "P2", None, 1, t(2011, 1, 1), 4.0, 7.0, "A"),
        ("11", "P1", None, 1, t(2011, 1, 5), 1.0, 7.0, "B"),
        ("11", "P1", None, 1, t(2011, 1, 5), 1.0, 7.0, "B"),  # repeated line
        ("12", "P9", None, 1, t(2011, 1, 11), 1.0, 8.0, None),
    ]
    got = {r.CustomerID: r for r in rfm_table(clean_invoice_lines(lines(spark, rows))).collect()}
    c7 = got[7]
    assert (c7.Frequency, c7.Monetary, c7.ProductDiversity, c7.Country) == (2, 8.0, 2, "B")
    assert c7.FirstPurchase == t(2011, 1, 1)
    assert c7.TenureDays == 11 and c7.Recency == 7
    assert c7.AvgOrderValue == 4.0
    assert got[8].Country is None and got[8].TenureDays == 1


def test_modal_country_ties_to_smallest(spark):
    countries = ["b", "a", "c", "b", "a", "c"]
    rows = [(str(i), "P", None, 1, t(2011, 1, 1), 1.0, 1.0, c) for i, c in enumerate(countries)]
    assert modal_country(clean_invoice_lines(lines(spark, rows))).first().Country == "a"


def test_collapse_rare_and_top_categories(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)], "id int, Country string")
    got = {r.id: r.Country for r in collapse_rare(df, "Country", 2).collect()}
    assert got == {1: "a", 2: "a", 3: "b", 4: "Other", 5: "Other"}
    top = top_categories(df, "Country", 5).orderBy("position").collect()
    assert [(r.position, r.Country, r.customers) for r in top] == [(1, "a", 2), (2, "b", 1), (3, "c", 1)]
