"""Literal cases for each column rule, band edge and cleaning trap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.functions import scores as sc
from encore.functions import text as tx


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn("x")).collect()]


def test_title_case_word_breaks(spark):
    values = ["TAYLOR swift", "Bettles", "BTS", "r&b", "K-POP", "pop/r&b", "o'brien", "3rd eye", "a b\tc",
              "", None, "éclair ÀB", "x[y](z){w}<v>", "  lead"]
    got = one_col(spark, values, tx.title_case)
    assert got == ["Taylor Swift", "Bettles", "Bts", "R&B", "K-Pop", "Pop/R&B", "O'brien", "3rd Eye", "A B\tC",
                   "", None, "Éclair Àb", "X[Y](Z){W}<V>", "  Lead"]


def test_trim_removes_only_spaces(spark):
    got = one_col(spark, ["  a  ", "\ta\t", " a"], lambda c: F.expr(tx.sql_trim_spaces(c)))
    assert got == ["a", "\ta\t", " a"]


def test_country_codes(spark):
    got = one_col(spark, ["U.K.", "korea", "US", "Sweden", None, " Canada", "united states of america", "España"],
                  tx.standardize_country)
    assert got == ["GB", "KR", "US", "SW", None, " C", "US", "ES"]


def test_region_codes_lack_four_countries(spark):
    got = one_col(spark, ["brasil", "South Korea", "Korea", "", "Puerto Rico", "GLOBAL"], tx.standardize_region)
    assert got == ["BR", "SO", "KO", "", "PU", "GL"]


def test_genre(spark):
    got = one_col(spark, ["pop music", "Rock Music", "r&b", "K-POP", "  hip hop  ", None], tx.normalize_genre)
    assert got == ["Pop", "Rock Music", "R&B", "K-Pop", "Hip Hop", None]


def test_album_type(spark):
    got = one_col(spark, ["Full Length", "Compilation", None, "single", "ep", " EP"], tx.standardize_album_type)
    assert got == ["LP", "LP", "LP", "Single", "EP", "LP"]


def test_label(spark):
    got = one_col(spark, ["SONY", "sony universal", "warner bros", "indie  label ", None], tx.standardize_label)
    assert got == ["Sony Music Entertainment", "Universal Music Group", "Warner Music Group", "Indie  Label ", None]


def test_platform(spark):
    got = one_col(spark, ["youtube", "AMAZON", "other fm", "itunes/apple", "Spotify Premium", "yt music"],
                  tx.standardize_platform)
    assert got == ["YouTube Music", "Amazon Music", "Other Fm", "Apple Music", "Spotify", "Yt Music"]


def test_featuring(spark):
    got = one_col(spark, ["ft. A", "featuring A", "Ft. A", "FEAT. A", "Swift.", None, "ft. A ft. B"],
                  tx.normalize_featuring)
    assert got == ["feat. A", "feat. A", "Ft. A", "FEAT. A", "Swifeat.", None, "feat. A feat. B"]


def test_album_english_title(spark):
    got = one_col(spark, ["La Vie en Rose", "help!", "", "Café", "two\nlines"], tx.album_english_title)
    assert got == [None, "Help!", "", "Café", "Two\nlines"]


def test_song_english_title(spark):
    df = spark.createDataFrame(
        [("Despacito", "es"), ("hello", "en"), ("hello", None), ("HELLO", "EN")], "t string, l string"
    )
    got = [r[0] for r in df.select(tx.song_english_title("t", "l")).collect()]
    assert got == ["Despacito", None, None, "Hello"]


def test_quality_score(spark):
    df = spark.createDataFrame([(9001,), (9002,), (0,), (29,), (-1,)], "id bigint")
    got = [str(r[0]) for r in df.select(sc.artist_quality_score(F.col("id"))).collect()]
    # A negative id keeps the sign of its remainders: 70 - 1 - 0.07.
    assert got == ["71.07", "72.14", "70.00", "99.03", "68.93"]


@pytest.mark.parametrize(
    "days,performance,alert,catalog",
    [
        (-1, "Expired", "EXPIRED", "Expired"),
        (0, "Expiring Soon", "CRITICAL", "Critical"),
        (29, "Expiring Soon", "CRITICAL", "Critical"),
        (30, "Renewal Upcoming", "WARNING", "Critical"),
        (31, "Renewal Upcoming", "WARNING", "Expiring Soon"),
        (60, "Renewal Upcoming", "ATTENTION", "Expiring Soon"),
        (89, "Renewal Upcoming", "ATTENTION", "Expiring Soon"),
        (90, "Active", "OK", "Expiring Soon"),
        (91, "Active", "OK", "Renewal Upcoming"),
        (180, "Active", "OK", "Renewal Upcoming"),
        (181, "Active", "OK", "Active"),
        (None, "Active", "OK", "Active"),
    ],
)
def test_contract_bands(spark, days, performance, alert, catalog):
    end = None if days is None else sc.AS_OF + dt.timedelta(days=days)
    df = spark.createDataFrame([(end,)], "d date")
    row = df.select(*[sc.contract_status(F.col("d"), sc.AS_OF, s) for s in ("performance", "alert", "catalog")]).first()
    assert tuple(row) == (performance, alert, catalog)


def test_tiers_and_engagement(spark):
    df = spark.createDataFrame([(1000.0,), (500.0,), (100.0,), (None,), (1000.5,)], "s double")
    assert [r[0] for r in df.select(sc.performance_tier(F.col("s"))).collect()] == [
        "Popular", "Growing", "Emerging", "Emerging", "Hit"]
    e = spark.createDataFrame([(10, 0.5, 0.0, 0), (10, 0.5, 0.0, None), (10, 0.5, 1.0, 1), (10, 0.5, 0.0, -1)],
                              "st bigint, sk double, sv double, ad bigint")
    got = [r[0] for r in e.select(sc.engagement_score(*[F.col(c) for c in ("st", "sk", "sv", "ad")])).collect()]
    assert got[0] == 0.0 and got[1] is None and got[3] is None
    assert abs(got[2] - 10 * 0.5 * 2 * 0.6931471805599453) < 1e-12
