"""Every report over a catalog small enough to work out by hand: three artists, three albums, four songs."""

import datetime as dt
from decimal import Decimal

import pytest

from encore.plans import reports as rp
from encore.plans import semantic as sem

DDL = """artist_id long, artist_name string, primary_genre string, artist_country string, contract_status string,
contract_days_remaining int, contract_end_date date, monthly_listeners long, social_followers long, artist_data_quality_score decimal(5,2),
album_id long, album_title string, album_release_date date, days_since_album_release int, album_type string, album_track_count long,
label_name string, song_id long, song_title string, is_explicit boolean, is_collaboration boolean, total_streams long,
avg_skip_rate double, avg_save_rate double, total_playlist_adds long, engagement_score double, performance_tier string"""
DAWN_DAY, EDGE_DAY, OLD_DAY, END = dt.date(2025, 12, 1), dt.date(2025, 8, 1), dt.date(2020, 1, 1), dt.date(2026, 1, 21)

ANA = (1, "Ana", "Pop", "US", "Critical", 20, END, 50, 60, Decimal("80.50"))
BO = (2, "Bo", "Rock", "GB", "Active", 400, dt.date(2027, 2, 5), 70, 80, Decimal("90.00"))
CY = (3, "Cy", None, "KR", "Active", None, None, None, None, None)
DAWN = (10, "Dawn", DAWN_DAY, 31, "LP", 10, "Sony")
EDGE = (20, "Edge", EDGE_DAY, 153, "EP", 5, None)
OLD = (21, "Old", OLD_DAY, 2192, "LP", 9, "Sony")
ROWS = [
    (*ANA, *DAWN, 100, "One", True, False, 40_000, 0.25, 0.5, 10, 1200.0, "Hit"),
    (*ANA, *DAWN, 101, "Two", False, True, 20_000, 0.75, 0.25, 21, 600.0, "Popular"),
    (*BO, *EDGE, 200, "Three", False, True, 10_000, None, None, None, None, "Emerging"),
    (*BO, *OLD, 201, "Four", None, False, 500_000, 0.5, 0.5, 4, 900.0, "Popular"),
    (*CY, *[None] * 7, None, None, None, False, None, None, None, None, None, "Emerging"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(ROWS, DDL)


def plain(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_genre_performance(catalog):
    assert plain(rp.genre_performance(catalog)) == [
        ("Rock", 1, 2, 2, 510_000, 900.0, 50.0, 50.0),
        ("Pop", 1, 1, 2, 60_000, 900.0, 50.0, 37.5),
    ]


def test_albums(catalog):
    assert plain(rp.underperforming_albums(catalog), "album_title", "album_total_streams", "album_avg_engagement", "performance_assessment") == [
        ("Edge", 10_000, None, "Needs Attention"),
        ("Dawn", 60_000, 900.0, "Below Target"),
    ]
    assert plain(rp.recent_albums(catalog.union(catalog))) == [("Dawn", "Ana", DAWN_DAY, "LP", 31), ("Edge", "Bo", EDGE_DAY, "EP", 153)]
    assert plain(sem.albums_below_genre_average(catalog)) == [(20, "Edge", "Bo", EDGE_DAY, "Rock", 10_000, 255_000.0)]


def test_song_comparisons(catalog):
    together = (2, 15_000.0, 600.0, 0.75, 0.25, 21.0, 0, 1)
    assert plain(rp.collaboration_vs_solo(catalog)) == [(True, *together), (False, 2, 270_000.0, 1050.0, 0.375, 0.5, 7.0, 1, 1)]
    first, last = (1, 40_000.0, 1200.0, 0.25, 0.5, 10.0, 1, 0), (1, 500_000.0, 900.0, 0.5, 0.5, 4.0, 0, 1)
    assert plain(sem.explicit_vs_clean(catalog)) == [(True, *first), (False, *together), (None, *last)]
    assert plain(sem.country_comparison(catalog), "artist_country", "song_count", "avg_playlist_adds") == [("GB", 2, 4.0), ("US", 2, 16.0)]


def test_artists(catalog):
    portfolio = rp.artist_portfolio(catalog)
    assert plain(portfolio, "artist_name", "album_count", "song_count", "total_artist_streams", "data_quality", "most_recent_release") == [
        ("Bo", 2, 2, 510_000, 90, EDGE_DAY),
        ("Ana", 1, 2, 60_000, 81, DAWN_DAY),
        ("Cy", 0, 0, None, None, None),
    ]
    assert plain(rp.top_collaborators(catalog)) == [("Ana", 1, 600.0), ("Bo", 1, None)]
    assert plain(sem.top_artist_collaboration_rate(catalog)) == [
        (2, "Bo", 510_000, 2, 1, 0.5), (1, "Ana", 60_000, 2, 1, 0.5), (3, "Cy", None, 0, 0, None),
    ]


def test_contracts(catalog):
    assert plain(rp.expiring_contracts(catalog.union(catalog)), "artist_name", "contract_days_remaining", "total_streams") == [
        ("Ana", 20, 40_000), ("Ana", 20, 20_000),
    ]
    assert plain(sem.renewal_priorities(catalog)) == [(1, "Ana", END, 20, "Critical", 2, 900.0)]
    assert plain(sem.renewal_priorities(catalog, min_score=901)) == []


def test_top_songs(catalog):
    twice = catalog.union(catalog)
    assert plain(rp.top_songs_by_engagement(twice), "song_title") == [("One",), ("Four",), ("Two",), ("Three",)]
    assert plain(rp.top_songs_by_streams(twice, 3), "song_title", "total_streams") == [("Four", 500_000), ("One", 40_000), ("Two", 20_000)]
    assert plain(sem.emerging_hits(twice), "song_id", "engagement_score") == [(100, 1200.0), (101, 600.0)]


def test_reports_that_take_plays_per_song(spark, catalog):
    totals = spark.createDataFrame(
        [(100, 5, Decimal("0.4"), 2, 3), (101, 7, None, 0, 1)],
        "song_id long, sum_streams long, sum_skip decimal(14,4), n_skip long, n_plays long",
    )
    assert plain(rp.song_title_stream_totals(catalog, totals, 3)) == [("Two", "Ana", 7, None), ("One", "Ana", 5, 0.2), ("Four", "Bo", None, None)]
    # Three plays of one song and one of the other: the artist's row stands four times.
    assert plain(rp.contracts_in_window(catalog, totals)) == [("Ana", END, 50)] * 4
    assert plain(rp.contracts_in_window(catalog, totals, k=2)) == [("Ana", END, 50)] * 2


def test_platforms(spark):
    day, next_day = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    trends = spark.createDataFrame(
        [(day, "Spotify", "US", 20), (day, "Spotify", "GB", 10), (day, "Apple Music", "US", 10), (next_day, "Other Fm", "US", None)],
        "metric_date date, platform string, region_code string, total_streams long",
    )
    daily = rp.platform_daily_streams(trends)
    assert sorted(plain(daily), key=str) == [(day, "Apple Music", 10), (day, "Spotify", 30), (next_day, "Other Fm", None)]
    assert plain(rp.platform_market_share(daily)) == [("Spotify", 30, 75.0), ("Apple Music", 10, 25.0), ("Other Fm", 0, 0.0)]
    assert plain(rp.platform_market_share(daily.where("streams IS NULL"))) == [("Other Fm", 0, 0.0)]
    assert plain(rp.platform_pivot(daily, ["Spotify", "Apple Music"])) == [(day, 30, 10), (next_day, 0, 0)]


def test_charts_of_the_top_artists(spark):
    top = spark.createDataFrame([(1, "Pop", "Active"), (2, "Pop", "Active"), (3, "Jazz", "Expired"), (4, None, "Active")],
                                "artist_id long, genre_primary string, contract_status string")
    assert sorted(plain(rp.contract_status_counts(top))) == [("Active", 3), ("Expired", 1)]
    assert plain(rp.genre_distribution(top)) == [("Pop", 2), ("Jazz", 1)]
