"""The queries stated as plain SQL (DuckDB dialect) over the RAW tables registered as views.

Each statement recomputes its result directly from the RAW tables in the
most literal way — clean row by row, join, then group — without any of
the pre-aggregation the Spark plans use, so comparing the two checks that
the plans' rewrites keep results unchanged. The statements are test
material, not a second engine: nothing in the library runs them.
"""

from __future__ import annotations

from encore.functions.text import COUNTRY_ALIASES, LABEL_KEYWORDS, PLATFORM_KEYWORDS, REGION_ALIASES

_BREAKS = r' \t\x{A0}!?@"\^#$&~_,.:;+\-*%/|\\\[\](){}<>'
_RUNS = f"[^{_BREAKS}]+|[{_BREAKS}]+"


def _tc(x: str) -> str:
    return f"array_to_string(list_transform(regexp_extract_all({x}, '{_RUNS}'), lambda w: upper(w[1]) || lower(w[2:])), '')"


def _name(x: str) -> str:
    return _tc(f"trim({x}, ' ')")


def _codes(x: str, aliases: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in aliases.items())
    return f"(CASE upper({x}) {whens} ELSE upper(substring({x}, 1, 2)) END)"


def _keywords(x: str, keywords) -> str:
    whens = " ".join(f"WHEN contains(upper({x}), '{k}') THEN '{v}'" for k, v in keywords)
    return f"(CASE {whens} ELSE {_tc(x)} END)"


NOW = "TIMESTAMP '2026-01-01 00:00:00'"
AS_OF = "DATE '2026-01-01'"

STG_CTES = f"""
stg_artists AS (
  SELECT artist_id, {_name('artist_name')} AS artist_name, {_codes('country_of_origin', COUNTRY_ALIASES)} AS country_code,
         {_name("replace(genre_primary, 'music', '')")} AS genre_primary, {_name('genre_secondary')} AS genre_secondary,
         label_signed_date, contract_end_date, social_followers, monthly_listeners,
         CAST(CAST((70 + artist_id % 30) * 100 + artist_id * 7 % 100 AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS quality_score,
         {NOW} AS processed_at
  FROM raw_artists),
stg_albums AS (
  SELECT album_id, artist_id, {_name('album_title')} AS album_title,
         CASE WHEN regexp_full_match(album_title, '[A-Za-z0-9 ]+') THEN NULL ELSE {_name('album_title')} END AS album_title_english,
         release_date,
         CASE WHEN upper(album_type) = 'EP' THEN 'EP' WHEN upper(album_type) = 'SINGLE' THEN 'Single' ELSE 'LP' END AS album_type,
         {_name('genre')} AS genre, total_tracks, {_keywords('label_name', LABEL_KEYWORDS)} AS label_name,
         distribution_region, {NOW} AS processed_at
  FROM raw_albums),
stg_songs AS (
  SELECT song_id, album_id, artist_id, {_name('song_title')} AS song_title,
         CASE WHEN language_original <> 'en' THEN {_name('song_title')} END AS song_title_english,
         duration_seconds, is_explicit, language_original,
         regexp_replace(featuring_artists, 'feat\\.|ft\\.|featuring', 'feat.', 'g') AS featuring_artists,
         isrc_code, track_number, {NOW} AS processed_at
  FROM raw_songs),
stg_streaming_metrics AS (
  SELECT metric_id, song_id, {_keywords('platform', PLATFORM_KEYWORDS)} AS platform,
         {_codes('region', REGION_ALIASES)} AS region_code, metric_date, stream_count, skip_rate, save_rate,
         playlist_adds, {NOW} AS processed_at
  FROM raw_streaming_metrics)"""

_CATALOG_STATUS = """CASE WHEN d < 0 THEN 'Expired' WHEN d <= 30 THEN 'Critical' WHEN d <= 90 THEN 'Expiring Soon'
         WHEN d <= 180 THEN 'Renewal Upcoming' ELSE 'Active' END"""

CATALOG_BASE_CTE = f"""
catalog_base AS (
  SELECT a.artist_id, a.artist_name, a.country_code AS artist_country, a.genre_primary AS primary_genre,
         a.genre_secondary AS secondary_genre, a.monthly_listeners, a.social_followers, a.label_signed_date,
         a.contract_end_date, CAST(date_diff('day', {AS_OF}, a.contract_end_date) AS INTEGER) AS contract_days_remaining,
         (SELECT {_CATALOG_STATUS} FROM (SELECT date_diff('day', {AS_OF}, a.contract_end_date) AS d)) AS contract_status,
         a.quality_score AS artist_data_quality_score,
         al.album_id, al.album_title, al.album_title_english, al.release_date AS album_release_date,
         CAST(date_diff('day', al.release_date, {AS_OF}) AS INTEGER) AS days_since_album_release, al.album_type,
         al.total_tracks AS album_track_count, al.label_name, al.distribution_region,
         s.song_id, s.song_title, s.song_title_english, s.duration_seconds, s.is_explicit, s.language_original,
         s.featuring_artists, coalesce(s.featuring_artists IS NOT NULL, false) AS is_collaboration, s.isrc_code,
         s.track_number, m.metric_id, m.platform, m.region_code, m.metric_date, m.stream_count, m.skip_rate,
         m.save_rate, m.playlist_adds
  FROM stg_artists a
  LEFT JOIN stg_albums al ON al.artist_id = a.artist_id
  LEFT JOIN stg_songs s ON s.album_id = al.album_id
  LEFT JOIN stg_streaming_metrics m ON m.song_id = s.song_id)"""

_DIMS = """artist_id, artist_name, artist_country, primary_genre, secondary_genre, monthly_listeners, social_followers,
    label_signed_date, contract_end_date, contract_days_remaining, contract_status, artist_data_quality_score,
    album_id, album_title, album_title_english, album_release_date, days_since_album_release, album_type,
    album_track_count, label_name, distribution_region, song_id, song_title, song_title_english, duration_seconds,
    is_explicit, language_original, featuring_artists, is_collaboration, isrc_code, track_number"""

CATALOG_ROLLUP_CTE = f"""
catalog_rollup0 AS (
  SELECT {_DIMS}, CAST(sum(stream_count) AS BIGINT) AS total_streams, avg(skip_rate) AS avg_skip_rate,
         avg(save_rate) AS avg_save_rate, CAST(sum(playlist_adds) AS BIGINT) AS total_playlist_adds
  FROM catalog_base GROUP BY ALL),
catalog_rollup1 AS (
  SELECT *, total_streams * (1 - avg_skip_rate) * (1 + avg_save_rate)
            * CASE WHEN 1 + total_playlist_adds > 0 THEN ln(1 + total_playlist_adds) END AS engagement_score
  FROM catalog_rollup0),
catalog_rollup AS (
  SELECT *, CASE WHEN engagement_score > 1000 THEN 'Hit' WHEN engagement_score > 500 THEN 'Popular'
                 WHEN engagement_score > 100 THEN 'Growing' ELSE 'Emerging' END AS performance_tier
  FROM catalog_rollup1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CATALOG = _with(STG_CTES, CATALOG_BASE_CTE, CATALOG_ROLLUP_CTE)

CLEAN_ARTISTS_SQL = _with(STG_CTES) + "\nSELECT * FROM stg_artists"
CLEAN_ALBUMS_SQL = _with(STG_CTES) + "\nSELECT * FROM stg_albums"
CLEAN_SONGS_SQL = _with(STG_CTES) + "\nSELECT * FROM stg_songs"
CLEAN_METRICS_SQL = _with(STG_CTES) + "\nSELECT * FROM stg_streaming_metrics"

CATALOG_BASE_SQL = _with(STG_CTES, CATALOG_BASE_CTE) + "\nSELECT * FROM catalog_base"
CATALOG_ROLLUP_SQL = CATALOG + "\nSELECT * FROM catalog_rollup"

_PERF_STATUS = """CASE WHEN d < 0 THEN 'Expired' WHEN d < 30 THEN 'Expiring Soon' WHEN d < 90 THEN 'Renewal Upcoming'
         ELSE 'Active' END"""


def _artist_performance(true_totals: bool) -> str:
    streams = (
        "CAST(sum(m.stream_count) AS BIGINT)"
        if not true_totals
        else "(SELECT CAST(sum(m2.stream_count) AS BIGINT) FROM stg_songs s2 JOIN stg_streaming_metrics m2 "
             "ON m2.song_id = s2.song_id WHERE s2.artist_id = a.artist_id)"
    )
    return _with(STG_CTES) + f"""
SELECT a.artist_id, a.artist_name, a.country_code, a.genre_primary, a.monthly_listeners, a.social_followers,
       a.contract_end_date,
       (SELECT {_PERF_STATUS} FROM (SELECT date_diff('day', {AS_OF}, a.contract_end_date) AS d)) AS contract_status,
       count(DISTINCT al.album_id) AS album_count, count(DISTINCT s.song_id) AS song_count,
       {streams} AS total_streams,
       avg(m.skip_rate) AS avg_skip_rate, avg(m.save_rate) AS avg_save_rate, a.quality_score
FROM stg_artists a
LEFT JOIN stg_albums al ON al.artist_id = a.artist_id
LEFT JOIN stg_songs s ON s.artist_id = a.artist_id
LEFT JOIN stg_streaming_metrics m ON m.song_id = s.song_id
GROUP BY a.artist_id, a.artist_name, a.country_code, a.genre_primary, a.monthly_listeners, a.social_followers,
         a.contract_end_date, a.quality_score"""


ARTIST_PERFORMANCE_SQL = _artist_performance(False)
ARTIST_PERFORMANCE_TRUE_TOTALS_SQL = _artist_performance(True)

CATALOG_HEALTH_SQL = _with(STG_CTES) + """
SELECT count(DISTINCT s.song_id) AS total_songs, count(DISTINCT al.album_id) AS total_albums,
       count(DISTINCT a.artist_id) AS total_artists,
       CAST(count(*) FILTER (WHERE s.is_explicit) AS BIGINT) AS explicit_songs,
       round(CAST(100 * count(*) FILTER (WHERE s.is_explicit) AS DECIMAL(38,10)) / nullif(count(*), 0), 2)::DOUBLE AS explicit_percentage,
       count(DISTINCT s.language_original) AS language_count,
       count(*) FILTER (WHERE s.language_original <> 'en') AS non_english_songs,
       count(*) FILTER (WHERE s.song_title_english IS NOT NULL) AS translated_songs,
       avg(s.duration_seconds) AS avg_duration_seconds,
       count(*) FILTER (WHERE s.featuring_artists IS NOT NULL) AS collaboration_songs
FROM stg_songs s
LEFT JOIN stg_albums al ON al.album_id = s.album_id
LEFT JOIN stg_artists a ON a.artist_id = s.artist_id"""

SONG_CONTEXT_SQL = _with(STG_CTES) + """
SELECT s.song_id, s.song_title, s.album_id, al.album_title, al.release_date AS album_release_date, al.album_type,
       s.artist_id, a.artist_name, a.country_code AS artist_country, s.language_original, s.is_explicit
FROM stg_songs s
LEFT JOIN stg_albums al ON al.album_id = s.album_id
LEFT JOIN stg_artists a ON a.artist_id = s.artist_id"""

STREAMING_TRENDS_SQL = _with(STG_CTES) + """
SELECT metric_date, platform, region_code, count(DISTINCT song_id) AS songs_streamed,
       CAST(sum(stream_count) AS BIGINT) AS total_streams, avg(skip_rate) AS avg_skip_rate, avg(save_rate) AS avg_save_rate,
       CAST(sum(playlist_adds) AS BIGINT) AS total_playlist_adds
FROM stg_streaming_metrics GROUP BY ALL"""

CONTRACT_ALERTS_SQL = _with(STG_CTES) + f"""
SELECT artist_id, artist_name, country_code, contract_end_date,
       CAST(date_diff('day', {AS_OF}, contract_end_date) AS INTEGER) AS days_until_expiry,
       CASE WHEN date_diff('day', {AS_OF}, contract_end_date) < 0 THEN 'EXPIRED'
            WHEN date_diff('day', {AS_OF}, contract_end_date) < 30 THEN 'CRITICAL'
            WHEN date_diff('day', {AS_OF}, contract_end_date) < 60 THEN 'WARNING' ELSE 'ATTENTION' END AS alert_level,
       monthly_listeners, social_followers
FROM stg_artists WHERE contract_end_date < DATE '2026-04-01'
ORDER BY contract_end_date, artist_id"""

TOP_ARTISTS_SQL = f"""WITH ap AS ({ARTIST_PERFORMANCE_SQL})
SELECT * FROM ap ORDER BY total_streams DESC NULLS LAST, artist_id, artist_name, country_code NULLS LAST,
  genre_primary NULLS LAST, monthly_listeners NULLS LAST, social_followers NULLS LAST, contract_end_date NULLS LAST,
  contract_status NULLS LAST, album_count, song_count, avg_skip_rate NULLS LAST, avg_save_rate NULLS LAST,
  quality_score NULLS LAST LIMIT 50"""

CONTRACT_STATUS_COUNTS_SQL = f"""WITH top AS ({TOP_ARTISTS_SQL})
SELECT contract_status, count(*) AS artist_count FROM top GROUP BY contract_status"""

GENRE_DISTRIBUTION_SQL = f"""WITH top AS ({TOP_ARTISTS_SQL})
SELECT genre_primary, count(*) AS artist_count FROM top WHERE genre_primary IS NOT NULL
GROUP BY genre_primary ORDER BY artist_count DESC, genre_primary LIMIT 10"""

EXPIRING_CONTRACTS_SQL = CATALOG + """
SELECT DISTINCT artist_name, contract_end_date, contract_days_remaining, contract_status, monthly_listeners,
       social_followers, total_streams, engagement_score, primary_genre
FROM catalog_rollup WHERE contract_status IN ('Critical', 'Expiring Soon')
ORDER BY contract_days_remaining NULLS LAST, total_streams DESC NULLS LAST, artist_name NULLS LAST,
  contract_end_date NULLS LAST, contract_status NULLS LAST, monthly_listeners NULLS LAST, social_followers NULLS LAST,
  engagement_score NULLS LAST, primary_genre NULLS LAST
LIMIT 20"""

CONTRACTS_IN_WINDOW_SQL = _with(STG_CTES, CATALOG_BASE_CTE) + """
SELECT artist_name, contract_end_date, monthly_listeners FROM catalog_base
WHERE contract_end_date >= DATE '2026-01-01' AND contract_end_date < DATE '2026-04-01'
ORDER BY contract_end_date, artist_name, monthly_listeners DESC NULLS LAST LIMIT 20"""

SEARCH_NAMES_SQL = """
SELECT artist_id, artist_name, country_of_origin, genre_primary FROM raw_artists
WHERE artist_name LIKE '%lil%' OR artist_name LIKE '%DJ%' OR artist_name LIKE '%Harbor%'"""

CLASSIFY_ISSUE_SQL = f"""
SELECT artist_id, artist_name,
       CASE WHEN artist_name <> {_tc('artist_name')} THEN 'Capitalization'
            WHEN country_of_origin IN ('USA', 'United States', 'U.S.A.') THEN 'Standardization'
            ELSE 'Spelling' END AS issue_type
FROM raw_artists"""

BEFORE_AFTER_SQL = _with(STG_CTES) + """
SELECT r.artist_id, r.artist_name AS raw_name, c.artist_name AS clean_name, r.country_of_origin AS raw_country,
       c.country_code AS clean_country, r.genre_primary AS raw_genre, c.genre_primary AS clean_genre, c.quality_score
FROM raw_artists r JOIN stg_artists c ON c.artist_id = r.artist_id
WHERE r.artist_name <> c.artist_name OR r.country_of_origin <> c.country_code"""

_SONG_COLS = """song_title, artist_name, album_title, total_streams, avg_skip_rate, avg_save_rate, engagement_score,
       performance_tier, primary_genre, album_release_date"""
_SONG_ORDER = """engagement_score DESC NULLS LAST, total_streams DESC NULLS LAST, song_title NULLS LAST,
  artist_name NULLS LAST, album_title NULLS LAST, avg_skip_rate NULLS LAST, avg_save_rate NULLS LAST,
  performance_tier NULLS LAST, primary_genre NULLS LAST, album_release_date NULLS LAST"""

TOP_SONGS_BY_ENGAGEMENT_SQL = CATALOG + f"""
SELECT DISTINCT {_SONG_COLS} FROM catalog_rollup WHERE song_id IS NOT NULL ORDER BY {_SONG_ORDER} LIMIT 10"""

TOP_SONGS_IN_PERIOD_SQL = TOP_SONGS_BY_ENGAGEMENT_SQL.replace(
    "LEFT JOIN stg_streaming_metrics m ON m.song_id = s.song_id",
    "LEFT JOIN (SELECT * FROM stg_streaming_metrics WHERE metric_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') m"
    " ON m.song_id = s.song_id",
)

TOP_SONGS_BY_STREAMS_SQL = CATALOG + """
SELECT DISTINCT song_title, artist_name, total_streams, avg_skip_rate, engagement_score
FROM catalog_rollup WHERE song_id IS NOT NULL
ORDER BY total_streams DESC NULLS LAST, engagement_score DESC NULLS LAST, song_title NULLS LAST,
  artist_name NULLS LAST, avg_skip_rate NULLS LAST LIMIT 10"""

SONG_TITLE_STREAM_TOTALS_SQL = _with(STG_CTES, CATALOG_BASE_CTE) + """
SELECT song_title, artist_name, CAST(sum(stream_count) AS BIGINT) AS total_streams, avg(skip_rate) AS avg_skip_rate
FROM catalog_base GROUP BY song_title, artist_name
ORDER BY total_streams DESC NULLS LAST, song_title NULLS LAST, artist_name NULLS LAST LIMIT 10"""

RECENT_ALBUMS_SQL = CATALOG + """
SELECT DISTINCT album_title, artist_name, album_release_date, album_type, days_since_album_release
FROM catalog_rollup WHERE album_id IS NOT NULL AND days_since_album_release <= 180
ORDER BY album_release_date DESC NULLS LAST, album_title NULLS LAST, artist_name NULLS LAST, album_type NULLS LAST,
  days_since_album_release NULLS LAST LIMIT 20"""

RECENT_ALBUMS_SIX_MONTHS_SQL = _with(STG_CTES, CATALOG_BASE_CTE) + """
SELECT DISTINCT album_title, artist_name, album_release_date, album_type FROM catalog_base
WHERE album_release_date >= DATE '2025-07-01'
ORDER BY album_release_date DESC, album_title NULLS LAST, artist_name NULLS LAST, album_type NULLS LAST"""

GENRE_PERFORMANCE_SQL = CATALOG + """
SELECT primary_genre, count(DISTINCT artist_name) AS artist_count, count(DISTINCT album_title) AS album_count,
       count(DISTINCT song_title) AS song_count, CAST(sum(total_streams) AS BIGINT) AS total_genre_streams,
       avg(engagement_score) AS avg_engagement_score,
       round(CAST(avg(avg_skip_rate) * 100 AS DECIMAL(38,18)), 2)::DOUBLE AS avg_skip_rate_pct,
       round(CAST(avg(avg_save_rate) * 100 AS DECIMAL(38,18)), 2)::DOUBLE AS avg_save_rate_pct
FROM catalog_rollup WHERE primary_genre IS NOT NULL GROUP BY primary_genre
ORDER BY total_genre_streams DESC NULLS LAST, primary_genre"""

UNDERPERFORMING_ALBUMS_SQL = CATALOG + """
SELECT album_title, artist_name, album_release_date, days_since_album_release, album_track_count,
       CAST(sum(total_streams) AS BIGINT) AS album_total_streams, avg(engagement_score) AS album_avg_engagement,
       label_name, primary_genre,
       CASE WHEN sum(total_streams) < 50000 THEN 'Needs Attention' ELSE 'Below Target' END AS performance_assessment
FROM catalog_rollup WHERE album_id IS NOT NULL AND days_since_album_release <= 180
GROUP BY album_title, artist_name, album_release_date, days_since_album_release, album_track_count, label_name, primary_genre
HAVING sum(total_streams) < 100000
ORDER BY album_total_streams, album_title NULLS LAST, artist_name NULLS LAST, album_release_date NULLS LAST,
  days_since_album_release NULLS LAST, album_track_count NULLS LAST, album_avg_engagement NULLS LAST,
  label_name NULLS LAST, primary_genre NULLS LAST, performance_assessment NULLS LAST
LIMIT 15"""

_COMPARE = """count(DISTINCT song_id) AS song_count, avg(total_streams) AS avg_streams_per_song,
       avg(engagement_score) AS avg_engagement, avg(avg_skip_rate) AS avg_skip_rate, avg(avg_save_rate) AS avg_save_rate,
       round(CAST(avg(total_playlist_adds) AS DECIMAL(38,10)), 0)::DOUBLE AS avg_playlist_adds,
       count(DISTINCT song_id) FILTER (WHERE performance_tier = 'Hit') AS hit_count,
       count(DISTINCT song_id) FILTER (WHERE performance_tier = 'Popular') AS popular_count"""

COLLABORATION_VS_SOLO_SQL = CATALOG + f"""
SELECT is_collaboration, {_COMPARE} FROM catalog_rollup WHERE song_id IS NOT NULL
GROUP BY is_collaboration ORDER BY is_collaboration DESC"""

EXPLICIT_VS_CLEAN_SQL = CATALOG + f"""
SELECT is_explicit, {_COMPARE} FROM catalog_rollup WHERE song_id IS NOT NULL
GROUP BY is_explicit ORDER BY is_explicit DESC NULLS LAST"""

COUNTRY_COMPARISON_SQL = CATALOG + f"""
SELECT artist_country, {_COMPARE} FROM catalog_rollup
WHERE song_id IS NOT NULL AND artist_country IN ('US', 'GB', 'KR')
GROUP BY artist_country ORDER BY artist_country"""

ARTIST_PORTFOLIO_SQL = CATALOG + """
SELECT artist_name, primary_genre, artist_country, contract_status, contract_days_remaining,
       count(DISTINCT album_id) AS album_count, count(DISTINCT song_id) AS song_count,
       CAST(sum(total_streams) AS BIGINT) AS total_artist_streams, avg(engagement_score) AS avg_engagement,
       monthly_listeners, social_followers, CAST(round(artist_data_quality_score, 0) AS DECIMAL(4,0)) AS data_quality,
       max(album_release_date) AS most_recent_release
FROM catalog_rollup WHERE artist_id IS NOT NULL
GROUP BY artist_name, primary_genre, artist_country, contract_status, contract_days_remaining, monthly_listeners,
         social_followers, artist_data_quality_score
ORDER BY total_artist_streams DESC NULLS LAST, artist_name NULLS LAST, primary_genre NULLS LAST,
  artist_country NULLS LAST, contract_status NULLS LAST, contract_days_remaining NULLS LAST, album_count, song_count,
  avg_engagement NULLS LAST, monthly_listeners NULLS LAST, social_followers NULLS LAST, data_quality NULLS LAST,
  most_recent_release NULLS LAST
LIMIT 20"""

TOP_COLLABORATORS_SQL = CATALOG + """
SELECT artist_name, count(DISTINCT song_title) AS collaboration_count, avg(engagement_score) AS avg_collaboration_engagement
FROM catalog_rollup WHERE is_collaboration GROUP BY artist_name
ORDER BY collaboration_count DESC, artist_name NULLS LAST LIMIT 20"""

TOP_ARTIST_COLLABORATION_RATE_SQL = CATALOG + """
SELECT artist_id, artist_name, CAST(sum(total_streams) AS BIGINT) AS total_streams,
       count(DISTINCT song_id) AS song_count, count(DISTINCT song_id) FILTER (WHERE is_collaboration) AS collaboration_songs,
       CASE WHEN count(DISTINCT song_id) > 0
            THEN count(DISTINCT song_id) FILTER (WHERE is_collaboration) / count(DISTINCT song_id) END AS collaboration_rate
FROM catalog_rollup WHERE artist_id IS NOT NULL GROUP BY artist_id, artist_name
ORDER BY total_streams DESC NULLS LAST, artist_id, artist_name NULLS LAST LIMIT 20"""

EMERGING_HITS_SQL = CATALOG + """
SELECT DISTINCT song_id, song_title, artist_name, total_streams, engagement_score, performance_tier
FROM catalog_rollup WHERE song_id IS NOT NULL AND total_streams < 100000 AND engagement_score > 200
ORDER BY engagement_score DESC, song_id, song_title NULLS LAST, artist_name NULLS LAST"""

RENEWAL_PRIORITIES_SQL = CATALOG + """
SELECT artist_id, artist_name, contract_end_date, contract_days_remaining, contract_status,
       count(DISTINCT song_id) AS song_count, avg(engagement_score) AS avg_engagement
FROM catalog_rollup
WHERE primary_genre = 'Pop' AND artist_country = 'US' AND contract_status IN ('Critical', 'Expiring Soon')
GROUP BY artist_id, artist_name, contract_end_date, contract_days_remaining, contract_status
HAVING avg(engagement_score) >= 500
ORDER BY avg_engagement DESC, artist_id"""

ALBUMS_BELOW_GENRE_AVERAGE_SQL = CATALOG + """,
albums AS (
  SELECT album_id, album_title, artist_name, album_release_date, primary_genre,
         CAST(sum(total_streams) AS BIGINT) AS album_streams
  FROM catalog_rollup WHERE album_id IS NOT NULL AND primary_genre IS NOT NULL
  GROUP BY album_id, album_title, artist_name, album_release_date, primary_genre),
means AS (SELECT primary_genre, avg(album_streams) AS genre_avg_streams FROM albums GROUP BY primary_genre)
SELECT a.album_id, a.album_title, a.artist_name, a.album_release_date, a.primary_genre, a.album_streams, m.genre_avg_streams
FROM albums a JOIN means m USING (primary_genre)
WHERE a.album_release_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' AND a.album_streams < m.genre_avg_streams
ORDER BY a.album_streams, a.album_id"""

PLATFORM_DAILY_STREAMS_SQL = _with(STG_CTES) + """
SELECT metric_date, platform, CAST(sum(stream_count) AS BIGINT) AS streams FROM stg_streaming_metrics GROUP BY ALL"""

PLATFORM_MARKET_SHARE_SQL = _with(STG_CTES) + """,
per AS (SELECT platform, CAST(coalesce(sum(stream_count), 0) AS BIGINT) AS streams FROM stg_streaming_metrics GROUP BY platform)
SELECT platform, streams,
       CASE WHEN (SELECT sum(streams) FROM per) > 0 THEN streams * 100.0 / (SELECT sum(streams) FROM per) ELSE 0.0 END AS share_pct
FROM per ORDER BY streams DESC, platform"""

PLATFORM_PIVOT_SQL = _with(STG_CTES) + """,
daily AS (SELECT metric_date, platform, sum(stream_count) AS streams FROM stg_streaming_metrics GROUP BY ALL)
SELECT metric_date,
  CAST(coalesce(sum(streams) FILTER (WHERE platform = 'Spotify'), 0) AS BIGINT) AS spotify,
  CAST(coalesce(sum(streams) FILTER (WHERE platform = 'Apple Music'), 0) AS BIGINT) AS apple_music,
  CAST(coalesce(sum(streams) FILTER (WHERE platform = 'Amazon Music'), 0) AS BIGINT) AS amazon_music,
  CAST(coalesce(sum(streams) FILTER (WHERE platform = 'YouTube Music'), 0) AS BIGINT) AS youtube_music,
  CAST(coalesce(sum(streams) FILTER (WHERE platform = 'Tidal'), 0) AS BIGINT) AS tidal,
  CAST(coalesce(sum(streams) FILTER (WHERE platform = 'Deezer'), 0) AS BIGINT) AS deezer,
  CAST(coalesce(sum(streams) FILTER (WHERE platform = 'Pandora'), 0) AS BIGINT) AS pandora
FROM daily GROUP BY metric_date ORDER BY metric_date"""

_PCT = "round(CAST(100 * {n} AS DECIMAL(38,10)) / nullif(count(*), 0), 2)::DOUBLE"

QUALITY_SCORECARD_SQL = _with(STG_CTES) + f"""
SELECT 'Artists' AS entity, count(*) AS total_records, avg(CAST(quality_score AS DOUBLE)) AS avg_quality_score,
       count(*) FILTER (WHERE quality_score >= 90) AS high_quality_count,
       {_PCT.format(n="count(*) FILTER (WHERE quality_score >= 90)")} AS high_quality_pct,
       count(*) FILTER (WHERE country_code IS NOT NULL) AS standardized_count, {NOW} AS measured_at
FROM stg_artists
UNION ALL
SELECT 'Songs', count(*), NULL, count(*) FILTER (WHERE song_title = {_tc('song_title')}),
       {_PCT.format(n=f"count(*) FILTER (WHERE song_title = {_tc('song_title')})")},
       count(*) FILTER (WHERE featuring_artists IS NULL OR starts_with(featuring_artists, 'feat.')), {NOW}
FROM stg_songs
UNION ALL
SELECT 'Streaming Metrics', count(*), NULL,
       count(*) FILTER (WHERE platform IN ('Spotify', 'Apple Music', 'Amazon Music', 'YouTube Music', 'Tidal', 'Deezer', 'Pandora')),
       {_PCT.format(n="count(*) FILTER (WHERE platform IN ('Spotify', 'Apple Music', 'Amazon Music', 'YouTube Music', 'Tidal', 'Deezer', 'Pandora'))")},
       count(*) FILTER (WHERE length(region_code) = 2), {NOW}
FROM stg_streaming_metrics"""

QUALITY_OVERVIEW_SQL = f"""WITH sc AS ({QUALITY_SCORECARD_SQL})
SELECT CAST(sum(total_records) AS BIGINT) AS total_records, avg(high_quality_pct) AS overall_quality_pct FROM sc"""

NAME_CONSISTENCY_SQL = f"""
SELECT 'name_consistency' AS metric_name,
       100.0 * count(*) FILTER (WHERE artist_name = {_name('artist_name')}) / nullif(count(*), 0) AS metric_value,
       95.0 AS target,
       coalesce(100.0 * count(*) FILTER (WHERE artist_name = {_name('artist_name')}) / nullif(count(*), 0) > 95, false) AS passed
FROM raw_artists"""

GENRE_STANDARDIZATION_SQL = _with(STG_CTES) + """,
v AS (SELECT 100.0 * count(*) FILTER (WHERE genre_primary IN ('Rock', 'Pop', 'Hip-Hop', 'R&B', 'Country', 'Electronic',
        'Jazz', 'Classical')) / nullif(count(genre_primary), 0) AS metric_value FROM stg_artists)
SELECT 'genre_standardization' AS metric_name, metric_value, 90.0 AS target, coalesce(metric_value > 90, false) AS passed FROM v"""

TRANSLATION_COVERAGE_SQL = _with(STG_CTES) + """,
v AS (SELECT 100.0 * count(*) FILTER (WHERE song_title_english IS NOT NULL) / nullif(count(*), 0) AS metric_value
      FROM stg_songs WHERE language_original IS NOT NULL AND language_original <> 'en')
SELECT 'translation_coverage' AS metric_name, metric_value, 100.0 AS target, coalesce(metric_value = 100, false) AS passed FROM v"""

METADATA_COMPLETENESS_SQL = _with(STG_CTES) + """,
v AS (SELECT 100.0 * sum((artist_name IS NOT NULL AND replace(artist_name, ' ', '') <> '')::INT
                        + (country_code IS NOT NULL AND replace(country_code, ' ', '') <> '')::INT
                        + (genre_primary IS NOT NULL AND replace(genre_primary, ' ', '') <> '')::INT
                        + (label_signed_date IS NOT NULL)::INT + (contract_end_date IS NOT NULL)::INT)
             / nullif(count(*) * 5, 0) AS metric_value FROM stg_artists)
SELECT 'metadata_completeness' AS metric_name, metric_value, 98.0 AS target, coalesce(metric_value > 98, false) AS passed FROM v"""

QUALITY_HISTORY_LATEST_SQL = """
SELECT metric_name, metric_value, measured_at FROM quality_history
ORDER BY measured_at DESC, metric_name, metric_value DESC NULLS LAST LIMIT 20"""

QUALITY_ALERTS_SQL = """
WITH h AS (SELECT DISTINCT metric_name, metric_value, measured_at FROM quality_history WHERE metric_value IS NOT NULL),
l AS (SELECT *, lag(metric_value) OVER (PARTITION BY metric_name ORDER BY measured_at, metric_value) AS previous_value FROM h),
f AS (SELECT metric_name, measured_at, metric_value, previous_value,
             coalesce(previous_value IS NOT NULL AND metric_value < previous_value, false) AS fell,
             CASE metric_name WHEN 'name_consistency' THEN NOT metric_value > 95
                              WHEN 'genre_standardization' THEN NOT metric_value > 90
                              WHEN 'translation_coverage' THEN NOT metric_value = 100
                              WHEN 'metadata_completeness' THEN NOT metric_value > 98 ELSE false END AS missed_target
      FROM l)
SELECT * FROM f WHERE fell OR missed_target ORDER BY metric_name, measured_at, metric_value"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'raw_artists' AS table_name, 'duplicate_key' AS check_name, count(*) - count(DISTINCT artist_id) AS violations FROM raw_artists
UNION ALL SELECT 'raw_artists', 'null_required', count(*) FILTER (WHERE artist_id IS NULL OR artist_name IS NULL) FROM raw_artists
UNION ALL SELECT 'raw_artists', 'too_long', count(*) FILTER (WHERE length(artist_name) > 500 OR length(country_of_origin) > 100
  OR length(genre_primary) > 100) FROM raw_artists
UNION ALL SELECT 'raw_albums', 'duplicate_key', count(*) - count(DISTINCT album_id) FROM raw_albums
UNION ALL SELECT 'raw_albums', 'null_required', count(*) FILTER (WHERE album_id IS NULL OR artist_id IS NULL OR album_title IS NULL) FROM raw_albums
UNION ALL SELECT 'raw_albums', 'too_long', count(*) FILTER (WHERE length(album_title) > 500 OR length(album_type) > 50
  OR length(genre) > 100 OR length(label_name) > 200 OR length(distribution_region) > 100) FROM raw_albums
UNION ALL SELECT 'raw_songs', 'duplicate_key', count(*) - count(DISTINCT song_id) FROM raw_songs
UNION ALL SELECT 'raw_songs', 'null_required', count(*) FILTER (WHERE song_id IS NULL OR album_id IS NULL OR artist_id IS NULL
  OR song_title IS NULL) FROM raw_songs
UNION ALL SELECT 'raw_songs', 'too_long', count(*) FILTER (WHERE length(song_title) > 500 OR length(language_original) > 50
  OR length(featuring_artists) > 500 OR length(isrc_code) > 20) FROM raw_songs
UNION ALL SELECT 'raw_streaming_metrics', 'duplicate_key', count(*) - count(DISTINCT metric_id) FROM raw_streaming_metrics
UNION ALL SELECT 'raw_streaming_metrics', 'null_required', count(*) FILTER (WHERE metric_id IS NULL OR song_id IS NULL
  OR platform IS NULL OR region IS NULL OR metric_date IS NULL) FROM raw_streaming_metrics
UNION ALL SELECT 'raw_streaming_metrics', 'too_long', count(*) FILTER (WHERE length(platform) > 100 OR length(region) > 100) FROM raw_streaming_metrics
UNION ALL SELECT 'raw_streaming_metrics', 'rate_out_of_range', count(*) FILTER (WHERE skip_rate < 0 OR skip_rate > 1
  OR save_rate < 0 OR save_rate > 1) FROM raw_streaming_metrics
UNION ALL SELECT 'raw_albums', 'orphan_artist_id', count(*) FROM raw_albums c
  WHERE NOT EXISTS (SELECT 1 FROM raw_artists p WHERE p.artist_id = c.artist_id)
UNION ALL SELECT 'raw_songs', 'orphan_artist_id', count(*) FROM raw_songs c
  WHERE NOT EXISTS (SELECT 1 FROM raw_artists p WHERE p.artist_id = c.artist_id)
UNION ALL SELECT 'raw_songs', 'orphan_album_id', count(*) FROM raw_songs c
  WHERE NOT EXISTS (SELECT 1 FROM raw_albums p WHERE p.album_id = c.album_id)
UNION ALL SELECT 'raw_streaming_metrics', 'orphan_song_id', count(*) FROM raw_streaming_metrics c
  WHERE NOT EXISTS (SELECT 1 FROM raw_songs p WHERE p.song_id = c.song_id)"""

ROW_COUNT_AUDIT_SQL = """
SELECT 'raw_artists' AS table_name, count(*) AS row_count FROM raw_artists
UNION ALL SELECT 'raw_albums', count(*) FROM raw_albums
UNION ALL SELECT 'raw_songs', count(*) FROM raw_songs
UNION ALL SELECT 'raw_streaming_metrics', count(*) FROM raw_streaming_metrics
UNION ALL SELECT 'stg_artists', count(*) FROM raw_artists
UNION ALL SELECT 'stg_albums', count(*) FROM raw_albums
UNION ALL SELECT 'stg_songs', count(*) FROM raw_songs
UNION ALL SELECT 'stg_streaming_metrics', count(*) FROM raw_streaming_metrics"""

BULK_LOAD_STAGING_SQL = """
SELECT 'stg_artists' AS table_name, count(*) AS row_count FROM raw_artists
UNION ALL SELECT 'stg_albums', count(*) FROM raw_albums
UNION ALL SELECT 'stg_songs', count(*) FROM raw_songs
UNION ALL SELECT 'stg_streaming_metrics', count(*) FROM raw_streaming_metrics"""

REFRESH_HISTORY_SQL = """
SELECT DISTINCT refresh_id, name, refresh_mode, target_lag, state, data_timestamp FROM refresh_log
WHERE name = 'stg_artists_dt' ORDER BY data_timestamp DESC, refresh_id DESC LIMIT 10"""

REFRESH_DURATIONS_SQL = """
SELECT DISTINCT refresh_id, name, refresh_start_time, refresh_end_time,
       (epoch_us(refresh_end_time) - epoch_us(refresh_start_time)) // 1000000 AS duration_seconds, state
FROM refresh_log WHERE name = 'stg_metrics_dt' AND state = 'SUCCEEDED'
ORDER BY refresh_start_time DESC, refresh_id DESC LIMIT 10"""

DATA_FRESHNESS_SQL = f"""
SELECT name, arg_max(target_lag, (refresh_start_time, refresh_id)) AS target_lag,
       max(data_timestamp) FILTER (WHERE state = 'SUCCEEDED') AS data_timestamp,
       CAST(trunc((epoch_us({NOW}) - epoch_us(max(data_timestamp) FILTER (WHERE state = 'SUCCEEDED'))) / 60000000) AS BIGINT)
         AS minutes_behind
FROM refresh_log GROUP BY name ORDER BY name"""

ESTIMATE_MODEL_COST_SQL = """
SELECT count(*) AS total_records, avg(length(artist_name)) AS avg_name_length,
       CAST(coalesce(sum(length(artist_name)), 0) AS BIGINT) AS total_characters,
       CAST(round(CAST(coalesce(sum(length(artist_name)), 0) AS DECIMAL(38,10)) / 4 / 1000 * 0.0001, 4) AS DECIMAL(20,4)) AS estimated_cost_usd
FROM raw_artists"""

CLASSIFY_GENRE_SQL = f"""
SELECT genre_primary AS genre_raw,
       CASE WHEN lower(genre_primary) SIMILAR TO '.*(hip hop|hip-hop|hiphop|rap).*' THEN 'Hip-Hop'
            WHEN contains(lower(genre_primary), 'r&b') OR contains(lower(genre_primary), 'rnb') THEN 'R&B'
            WHEN contains(lower(genre_primary), 'electronic') OR contains(lower(genre_primary), 'edm')
              OR contains(lower(genre_primary), 'dance') THEN 'Electronic'
            WHEN contains(lower(genre_primary), 'rock') THEN 'Rock'
            WHEN contains(lower(genre_primary), 'pop') THEN 'Pop'
            WHEN contains(lower(genre_primary), 'country') THEN 'Country'
            WHEN contains(lower(genre_primary), 'jazz') THEN 'Jazz'
            WHEN contains(lower(genre_primary), 'classical') THEN 'Classical'
            ELSE {_name("replace(genre_primary, 'music', '')")} END AS genre_standard,
       lower(genre_primary) SIMILAR TO '.*(hip hop|hip-hop|hiphop|rap|r&b|rnb|electronic|edm|dance|rock|pop|country|jazz|classical).*' AS matched
FROM (SELECT DISTINCT genre_primary FROM raw_artists WHERE genre_primary IS NOT NULL)"""

TRANSLATE_TITLES_SQL = _with(STG_CTES) + """,
g AS (SELECT language_code, lower(title_foreign) AS t, arg_min(title_english, glossary_id) AS english
      FROM title_glossary GROUP BY language_code, lower(title_foreign))
SELECT s.song_id, s.language_original, s.song_title, coalesce(g.english, s.song_title_english) AS song_title_english,
       g.english IS NOT NULL AS translated
FROM stg_songs s LEFT JOIN g ON g.language_code = s.language_original AND g.t = lower(s.song_title)
  AND s.language_original IN ('es', 'fr', 'de', 'ja', 'ko')"""

TABLE_CHANGES_ARTISTS_SQL = """
WITH feed AS (SELECT DISTINCT * FROM artist_changes),
latest AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY seq DESC) = 1),
after AS (
  SELECT artist_id, artist_name, country_of_origin, genre_primary, genre_secondary, label_signed_date, contract_end_date,
         social_followers, monthly_listeners, created_at
  FROM raw_artists r WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.artist_id = r.artist_id)
  UNION ALL
  SELECT artist_id, artist_name, country_of_origin, genre_primary, genre_secondary, label_signed_date, contract_end_date,
         social_followers, monthly_listeners, created_at FROM latest WHERE action = 'INSERT'),
before_n AS (SELECT *, row_number() OVER (PARTITION BY artist_id, artist_name, country_of_origin, genre_primary,
    genre_secondary, label_signed_date, contract_end_date, social_followers, monthly_listeners, created_at) AS n
  FROM (SELECT artist_id, artist_name, country_of_origin, genre_primary, genre_secondary, label_signed_date,
               contract_end_date, social_followers, monthly_listeners, created_at FROM raw_artists)),
after_n AS (SELECT *, row_number() OVER (PARTITION BY artist_id, artist_name, country_of_origin, genre_primary,
    genre_secondary, label_signed_date, contract_end_date, social_followers, monthly_listeners, created_at) AS n FROM after),
dels AS (SELECT 'DELETE' AS action, * FROM (SELECT * FROM before_n EXCEPT ALL SELECT * FROM after_n)),
ins AS (SELECT 'INSERT' AS action, * FROM (SELECT * FROM after_n EXCEPT ALL SELECT * FROM before_n)),
allc AS (SELECT * FROM dels UNION ALL SELECT * FROM ins)
SELECT action, count(DISTINCT action) OVER (PARTITION BY artist_id) > 1 AS is_update, artist_id, artist_name,
       country_of_origin, genre_primary, genre_secondary, label_signed_date, contract_end_date,
       social_followers, monthly_listeners, created_at
FROM allc"""


def _apply_feed(raw: str, feed: str, key: str, inserts_only: bool) -> str:
    cols = {
        "raw_artists": "artist_id, artist_name, country_of_origin, genre_primary, genre_secondary, label_signed_date, "
                       "contract_end_date, "
                       "social_followers, monthly_listeners, created_at",
        "raw_albums": "album_id, artist_id, album_title, release_date, album_type, genre, total_tracks, label_name, "
                      "distribution_region, created_at",
        "raw_songs": "song_id, album_id, artist_id, song_title, duration_seconds, is_explicit, language_original, "
                     "featuring_artists, isrc_code, track_number, created_at",
        "raw_streaming_metrics": "metric_id, song_id, platform, region, metric_date, stream_count, skip_rate, save_rate, "
                                 "playlist_adds, created_at",
    }[raw]
    where = "WHERE action = 'INSERT'" if inserts_only else ""
    keep = "" if inserts_only else "WHERE action = 'INSERT'"
    return f"""(
  SELECT {cols} FROM {raw} r WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.{key} = r.{key})
  UNION ALL SELECT {cols} FROM latest {keep})""", f"""latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM {feed}) {where}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1)"""


def _feed_statement(entity_raw: str, feed: str, key: str, stg: str, inserts_only: bool) -> str:
    body, latest_cte = _apply_feed(entity_raw, feed, key, inserts_only)
    ctes = STG_CTES.replace(f"FROM {entity_raw})", f"FROM current_raw)")
    return f"WITH {latest_cte},\ncurrent_raw AS {body},{ctes}\nSELECT * FROM {stg}"


_FEEDS = [
    ("artists", "raw_artists", "artist_changes", "artist_id", "stg_artists"),
    ("albums", "raw_albums", "album_changes", "album_id", "stg_albums"),
    ("songs", "raw_songs", "song_changes", "song_id", "stg_songs"),
    ("metrics", "raw_streaming_metrics", "metric_changes", "metric_id", "stg_streaming_metrics"),
]

INCREMENTAL_CLEAN_SQL = {e: _feed_statement(r, f, k, s, True) for e, r, f, k, s in _FEEDS}
REFRESH_DERIVED_SQL = {e: _feed_statement(r, f, k, s, False) for e, r, f, k, s in _FEEDS}

STREAMING_TRENDS_LIVE_SQL = REFRESH_DERIVED_SQL["metrics"].replace(
    "\nSELECT * FROM stg_streaming_metrics",
    """
SELECT metric_date, platform, region_code, count(DISTINCT song_id) AS songs_streamed,
       CAST(sum(stream_count) AS BIGINT) AS total_streams, avg(skip_rate) AS avg_skip_rate, avg(save_rate) AS avg_save_rate,
       CAST(sum(playlist_adds) AS BIGINT) AS total_playlist_adds
FROM stg_streaming_metrics GROUP BY ALL""",
)

def _latest(table: str, key: str, others: str) -> str:
    """A CTE that puts each id's latest load in the place of its RAW table."""
    order = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in ("created_at," + others).split(","))
    return f"{table} AS (SELECT * FROM main.{table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


_LATEST_SONGS = _latest("raw_songs", "song_id", "album_id, artist_id, song_title, duration_seconds, is_explicit, language_original, "
                        "featuring_artists, isrc_code, track_number")

WEEKLY_SONG_CHART_SQL = _with(_LATEST_SONGS, STG_CTES) + """,
sums AS (SELECT CAST(date_trunc('week', metric_date) AS DATE) AS week_start, song_id, CAST(sum(stream_count) AS BIGINT) AS streams
         FROM stg_streaming_metrics GROUP BY ALL HAVING sum(stream_count) > 0),
chart AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY streams DESC, song_id) AS INT) AS rank
          FROM sums QUALIFY rank <= 100)
SELECT c.week_start, c.rank, c.song_id, s.song_title, c.streams,
       (SELECT p.rank FROM chart p WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_rank,
       (SELECT min(p.rank) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS peak_rank,
       (SELECT count(*) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN stg_songs s USING (song_id)"""

STAR_SCHEMA_LOAD_SQL = _with(_LATEST_SONGS, STG_CTES) + """,
ar AS (SELECT artist_id, row_number() OVER (ORDER BY artist_id) AS k FROM (SELECT DISTINCT artist_id FROM raw_artists)),
al AS (SELECT album_id, row_number() OVER (ORDER BY album_id) AS k FROM (SELECT DISTINCT album_id FROM raw_albums)),
so AS (SELECT song_id, album_id, artist_id, row_number() OVER (ORDER BY song_id) AS k FROM raw_songs),
pl AS (SELECT platform, row_number() OVER (ORDER BY platform) AS k FROM (SELECT DISTINCT platform FROM stg_streaming_metrics))
SELECT m.metric_id, m.metric_date, coalesce(so.k, 0) AS song_key, coalesce(al.k, 0) AS album_key, coalesce(ar.k, 0) AS artist_key,
       coalesce(pl.k, 0) AS platform_key, m.region_code, m.stream_count, m.skip_rate, m.save_rate, m.playlist_adds
FROM stg_streaming_metrics m LEFT JOIN so USING (song_id) LEFT JOIN al ON al.album_id = so.album_id
LEFT JOIN ar ON ar.artist_id = so.artist_id LEFT JOIN pl USING (platform)"""


def _standing(raw: str, key: str, columns: str, invalid: str, orphan: str = "FALSE") -> str:
    """CTEs that give every row of a RAW table its reason to be refused, NULL for accepted ones."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns.split(", "))
    return f"""
{raw}_ranked AS (
  SELECT *, {invalid} AS invalid, row_number() OVER (PARTITION BY {invalid}, {key} ORDER BY created_at DESC NULLS LAST, {order}) AS place
  FROM {raw}),
{raw}_judged AS (
  SELECT '{raw}' AS table_name, {key} AS row_id, created_at,
         CASE WHEN invalid THEN 'invalid' WHEN place > 1 THEN 'superseded' WHEN {orphan} THEN 'orphan' END AS reason
  FROM {raw}_ranked)"""


def _invalid(required: str, **longest: int) -> str:
    missing = " OR ".join(f"{c} IS NULL" for c in required.split(", "))
    return f"({missing} OR " + " OR ".join(f"coalesce(length({c}) > {n}, FALSE)" for c, n in longest.items()) + ")"


def _unaccepted(column: str, parent: str) -> str:
    return f"{column} NOT IN (SELECT row_id FROM {parent}_judged WHERE reason IS NULL)"


LOAD_WITH_QUARANTINE_SQL = _with(
    _standing("raw_artists", "artist_id", "artist_name, country_of_origin, genre_primary, genre_secondary, label_signed_date, "
              "contract_end_date, social_followers, monthly_listeners",
              _invalid("artist_id, artist_name", artist_name=500, country_of_origin=100, genre_primary=100, genre_secondary=100)),
    _standing("raw_albums", "album_id", "artist_id, album_title, release_date, album_type, genre, total_tracks, label_name, distribution_region",
              _invalid("album_id, artist_id, album_title", album_title=500, album_type=50, genre=100, label_name=200, distribution_region=100),
              _unaccepted("artist_id", "raw_artists")),
    _standing("raw_songs", "song_id", "album_id, artist_id, song_title, duration_seconds, is_explicit, language_original, "
              "featuring_artists, isrc_code, track_number",
              _invalid("song_id, album_id, artist_id, song_title", song_title=500, language_original=50, featuring_artists=500, isrc_code=20),
              _unaccepted("album_id", "raw_albums") + " OR " + _unaccepted("artist_id", "raw_artists")),
    _standing("raw_streaming_metrics", "metric_id", "song_id, platform, region, metric_date, stream_count, skip_rate, save_rate, playlist_adds",
              "(" + _invalid("metric_id, song_id, platform, region, metric_date", platform=100, region=100)
              + " OR coalesce(skip_rate < 0 OR skip_rate > 1, FALSE) OR coalesce(save_rate < 0 OR save_rate > 1, FALSE))",
              _unaccepted("song_id", "raw_songs")),
) + "\nUNION ALL".join(f"\nSELECT * FROM {t}_judged WHERE reason IS NOT NULL" for t in ("raw_artists", "raw_albums", "raw_songs", "raw_streaming_metrics"))


ORACLE_SQL: dict[str, str] = {
    "clean_artists": CLEAN_ARTISTS_SQL,
    "clean_albums": CLEAN_ALBUMS_SQL,
    "clean_songs": CLEAN_SONGS_SQL,
    "clean_metrics": CLEAN_METRICS_SQL,
    "catalog_base": CATALOG_BASE_SQL,
    "catalog_rollup": CATALOG_ROLLUP_SQL,
    "artist_performance": ARTIST_PERFORMANCE_SQL,
    "artist_performance_true_totals": ARTIST_PERFORMANCE_TRUE_TOTALS_SQL,
    "catalog_health": CATALOG_HEALTH_SQL,
    "song_context": SONG_CONTEXT_SQL,
    "streaming_trends": STREAMING_TRENDS_SQL,
    "contract_alerts": CONTRACT_ALERTS_SQL,
    "top_artists": TOP_ARTISTS_SQL,
    "contract_status_counts": CONTRACT_STATUS_COUNTS_SQL,
    "genre_distribution": GENRE_DISTRIBUTION_SQL,
    "expiring_contracts": EXPIRING_CONTRACTS_SQL,
    "contracts_in_window": CONTRACTS_IN_WINDOW_SQL,
    "search_names": SEARCH_NAMES_SQL,
    "classify_issue": CLASSIFY_ISSUE_SQL,
    "before_after": BEFORE_AFTER_SQL,
    "top_songs_by_engagement": TOP_SONGS_BY_ENGAGEMENT_SQL,
    "entry_top_songs": TOP_SONGS_BY_ENGAGEMENT_SQL,
    "top_songs_in_period": TOP_SONGS_IN_PERIOD_SQL,
    "top_songs_by_streams": TOP_SONGS_BY_STREAMS_SQL,
    "song_title_stream_totals": SONG_TITLE_STREAM_TOTALS_SQL,
    "recent_albums": RECENT_ALBUMS_SQL,
    "recent_albums_six_months": RECENT_ALBUMS_SIX_MONTHS_SQL,
    "genre_performance": GENRE_PERFORMANCE_SQL,
    "underperforming_albums": UNDERPERFORMING_ALBUMS_SQL,
    "collaboration_vs_solo": COLLABORATION_VS_SOLO_SQL,
    "explicit_vs_clean": EXPLICIT_VS_CLEAN_SQL,
    "country_comparison": COUNTRY_COMPARISON_SQL,
    "artist_portfolio": ARTIST_PORTFOLIO_SQL,
    "top_collaborators": TOP_COLLABORATORS_SQL,
    "top_artist_collaboration_rate": TOP_ARTIST_COLLABORATION_RATE_SQL,
    "emerging_hits": EMERGING_HITS_SQL,
    "renewal_priorities": RENEWAL_PRIORITIES_SQL,
    "albums_below_genre_average": ALBUMS_BELOW_GENRE_AVERAGE_SQL,
    "platform_daily_streams": PLATFORM_DAILY_STREAMS_SQL,
    "platform_market_share": PLATFORM_MARKET_SHARE_SQL,
    "platform_pivot": PLATFORM_PIVOT_SQL,
    "quality_scorecard": QUALITY_SCORECARD_SQL,
    "quality_overview": QUALITY_OVERVIEW_SQL,
    "name_consistency": NAME_CONSISTENCY_SQL,
    "genre_standardization": GENRE_STANDARDIZATION_SQL,
    "translation_coverage": TRANSLATION_COVERAGE_SQL,
    "metadata_completeness": METADATA_COMPLETENESS_SQL,
    "quality_history_latest": QUALITY_HISTORY_LATEST_SQL,
    "quality_alerts": QUALITY_ALERTS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "row_count_audit": ROW_COUNT_AUDIT_SQL,
    "bulk_load_staging": BULK_LOAD_STAGING_SQL,
    "refresh_history": REFRESH_HISTORY_SQL,
    "refresh_durations": REFRESH_DURATIONS_SQL,
    "data_freshness": DATA_FRESHNESS_SQL,
    "estimate_model_cost": ESTIMATE_MODEL_COST_SQL,
    "classify_genre": CLASSIFY_GENRE_SQL,
    "translate_titles": TRANSLATE_TITLES_SQL,
    "table_changes_artists": TABLE_CHANGES_ARTISTS_SQL,
    "incremental_clean_artists": INCREMENTAL_CLEAN_SQL["artists"],
    "incremental_clean_albums": INCREMENTAL_CLEAN_SQL["albums"],
    "incremental_clean_songs": INCREMENTAL_CLEAN_SQL["songs"],
    "incremental_clean_metrics": INCREMENTAL_CLEAN_SQL["metrics"],
    "refresh_derived_artists": REFRESH_DERIVED_SQL["artists"],
    "refresh_derived_albums": REFRESH_DERIVED_SQL["albums"],
    "refresh_derived_songs": REFRESH_DERIVED_SQL["songs"],
    "refresh_derived_metrics": REFRESH_DERIVED_SQL["metrics"],
    "streaming_trends_live": STREAMING_TRENDS_LIVE_SQL,
    "weekly_song_chart": WEEKLY_SONG_CHART_SQL,
    "star_schema_load": STAR_SCHEMA_LOAD_SQL,
    "load_with_quarantine": LOAD_WITH_QUARANTINE_SQL,
}
