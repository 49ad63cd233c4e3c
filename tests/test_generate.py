"""The sample-catalog generator: sizes, references, where its names come from, determinism, and that cleaning works on it."""

import pytest
from pyspark.sql import functions as F

from encore.operators.cleaning import clean_metrics
from encore.sources.generate import PLATFORMS, generate_catalog
from encore.sources.schemas import TABLES
from encore.sources.tables import read_table

SIZES = {"artists": 60, "albums": 170, "songs": 530, "metrics": 4100}


@pytest.fixture(scope="module")
def lists(spark, sf001):
    return read_table(spark, sf001, "name_dictionary"), read_table(spark, sf001, "title_glossary")


@pytest.fixture(scope="module")
def catalog(spark, lists):
    return {name: df.cache() for name, df in generate_catalog(spark, *lists, SIZES, partitions=3).items()}


def test_schemas_and_gapless_ids(catalog):
    for (name, df), n in zip(catalog.items(), SIZES.values()):
        assert df.schema.simpleString() == TABLES[name].simpleString()
        key = df.columns[0]
        assert tuple(df.agg(F.count("*"), F.count_distinct(key), F.min(key), F.max(key)).first()) == (n, n, 1, n)


def test_every_reference_resolves(catalog):
    artists, albums, songs, metrics = catalog.values()
    assert albums.join(artists, "artist_id", "left_anti").count() == 0
    assert songs.join(albums, ["album_id", "artist_id"], "left_anti").count() == 0
    assert metrics.join(songs, "song_id", "left_anti").count() == 0


def test_names_come_from_the_dictionary_and_half_are_soiled(catalog, lists):
    known = {r.canonical_name for r in lists[0].collect()}
    names = [r.artist_name for r in catalog["raw_artists"].collect()]
    assert 0.2 * len(names) < sum(n in known for n in names) < len(names)


def test_same_rows_however_partitioned(spark, lists, catalog):
    other = generate_catalog(spark, *lists, SIZES, partitions=7)
    for name, df in catalog.items():
        assert df.exceptAll(other[name]).count() == 0


def test_cleaning_restores_platforms_written_in_another_case(catalog):
    cleaned = clean_metrics(catalog["raw_streaming_metrics"].where(F.lower("platform").isin([p.lower() for p in PLATFORMS])))
    assert {r.platform for r in cleaned.select("platform").distinct().collect()} <= set(PLATFORMS)


def test_empty_lists_still_name_everything(spark, lists):
    empty = generate_catalog(spark, *(x.limit(0) for x in lists), {"artists": 3, "albums": 3, "songs": 3, "metrics": 3})
    assert empty["raw_artists"].where("artist_name IS NULL").count() == 0
    assert empty["raw_songs"].where("song_title IS NULL").count() == 0
