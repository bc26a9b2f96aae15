"""DuckDB SQL equivalents of the video results, run against views named after the raw tables."""


def _response_status_sql(table: str) -> str:
    return f"""
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS doc,
           CASE WHEN body IS NULL THEN 'missing' WHEN json_type(doc) <> 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '$.items') = 'ARRAY' THEN 'usable' ELSE 'refused' END AS status
    FROM {table}
    """


def _usable_responses_sql(table: str) -> str:
    return f"""
    SELECT *, json_extract(doc, '$.items[*]') AS items
    FROM ({_response_status_sql(f"(SELECT DISTINCT * FROM {table})")}) WHERE status = 'usable'
    """


def _explode_items_sql(table: str) -> str:
    return f"""
    SELECT response_id, fetched_at, unnest(items) AS item, unnest(range(len(items)))::INT AS item_pos
    FROM ({_usable_responses_sql(table)})
    """


def _latest_items_sql(table: str) -> str:
    return f"""
    SELECT * FROM ({_explode_items_sql(table)}) WHERE (item ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item ->> 'id' ORDER BY {_NEWEST}, item_pos DESC) = 1
    """


def _parse_count_sql(field: str) -> str:
    return rf"TRY_CAST(regexp_extract(item ->> '$.statistics.{field}', '^(\d{{1,18}})(\.0+)?$', 1) AS BIGINT)"


def _format_label_sql(column: str, unit: int, suffix: str) -> str:
    rounds_up = f"2 * ({column} % {unit}) + {column} // {unit} % 2 > {unit}"
    return f"format('{{:,}}', {column} // {unit} + ({rounds_up})::INT) || '{suffix}'"


def _integer_bin_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"least(49, 50 * ({column}::HUGEINT - {low}) // greatest({high} - {low}, 1))::INT"


def _double_bin_sql(column: str) -> str:
    low = f"min({column}) OVER plot"
    high = f"max({column}) OVER plot"
    return f"if({high} = {low}, 0, least(49, floor(50 * ({column} - {low}) / ({high} - {low}))))::INT"


def _views_grid_sql(feature: str, bin_name: str) -> str:
    return f"""
    SELECT channel_title, {bin_name}, views_bin, count(*) AS video_count, avg(view_count) AS mean_views
    FROM (SELECT *, {_integer_bin_sql(feature)} AS {bin_name}, {_integer_bin_sql("view_count")} AS views_bin
          FROM ({_VIEWED}) WHERE {feature} IS NOT NULL)
    GROUP BY 1, 2, 3
    """


def _content_words_sql(texts_sql: str) -> str:
    """Build a query that tokenizes the ``(grp, txt)`` rows of ``texts_sql``, dropping stop words and numbers."""
    return rf"""
    SELECT grp, regexp_replace(run, '''s$', '') AS word
    FROM (SELECT grp, unnest(regexp_extract_all(lower(piece), '[\pL\pN_][\pL\pN_'']*')) AS run
          FROM (SELECT grp, unnest(regexp_extract_all(txt, {_PIECE})) AS piece FROM ({texts_sql}))
          WHERE piece NOT IN (SELECT word FROM stop_words))
    WHERE NOT regexp_full_match(word, '\d+')
      AND word NOT IN (SELECT s.word FROM stop_words s WHERE list_name = 'english')
    """


def _word_cloud_sql(texts_sql: str) -> str:
    return f"""
    WITH counts AS MATERIALIZED (SELECT grp, word, count(*) AS n FROM ({_content_words_sql(texts_sql)}) GROUP BY ALL),
    folded AS (SELECT w.grp, coalesce(singular.word, w.word) AS word, sum(w.n)::BIGINT AS occurrences
               FROM counts w LEFT JOIN (SELECT * FROM counts WHERE NOT ends_with(word, 's')) singular
                 ON singular.word || 's' = w.word AND singular.grp IS NOT DISTINCT FROM w.grp
               GROUP BY 1, 2)
    SELECT *, occurrences / max(occurrences) OVER (PARTITION BY grp) AS weight,
           row_number() OVER (PARTITION BY grp ORDER BY occurrences DESC, word) AS rank_no
    FROM folded QUALIFY rank_no <= 200
    """


_NEWEST = "fetched_at DESC, response_id DESC"
_PIECE = r"'[^\pZ\t-\r\x{85}]+'"

RESPONSE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, status,
           CASE WHEN status = 'refused' THEN (doc ->> '$.error.code')::INT END AS error_code,
           sum(copies)::BIGINT AS row_count, count(*) AS response_count,
           sum(if(status = 'usable', json_array_length(doc, '$.items'), 0))::BIGINT AS item_count
    FROM ({_response_status_sql(f"(SELECT response_id, body, count(*) AS copies FROM {table} GROUP BY ALL)")})
    GROUP BY 1, 2, 3
    """
    for table in (
        "channel_responses",
        "playlist_responses",
        "video_responses",
        "comment_responses",
    )
)

FLATTEN_CHANNELS = f"""
SELECT item ->> 'id' AS channel_id, item ->> '$.snippet.title' AS channel_name,
       {_parse_count_sql("subscriberCount")} AS subscribers, {_parse_count_sql("viewCount")} AS views,
       {_parse_count_sql("videoCount")} AS total_videos,
       item ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id
FROM ({_latest_items_sql("channel_responses")})
"""

PLAYLIST_VIDEO_IDS = f"""
WITH RECURSIVE
saved AS MATERIALIZED (
    SELECT response_id, pull_id, playlist_id, page_token, doc ->> 'nextPageToken' AS next_token, items
    FROM ({_usable_responses_sql("playlist_responses")})
    QUALIFY row_number() OVER (PARTITION BY pull_id, playlist_id, page_token ORDER BY {_NEWEST}) = 1),
walk AS (
    SELECT pull_id, playlist_id, next_token, items, [response_id] AS visited FROM saved WHERE page_token IS NULL
    UNION ALL
    SELECT pull_id, playlist_id, saved.next_token, saved.items, list_append(visited, response_id)
    FROM walk JOIN saved USING (pull_id, playlist_id)
    WHERE page_token = walk.next_token AND NOT list_contains(visited, response_id))
SELECT pull_id, playlist_id,
       row_number() OVER (PARTITION BY pull_id, playlist_id ORDER BY page_no, place) AS list_pos,
       page_no, item ->> '$.contentDetails.videoId' AS video_id
FROM (SELECT pull_id, playlist_id, len(visited)::INT AS page_no, unnest(items) AS item,
             unnest(range(len(items))) AS place
      FROM walk)
"""

FLATTEN_VIDEOS = f"""
SELECT response_id, item_pos, item ->> 'id' AS video_id, item ->> '$.snippet.channelTitle' AS channel_title,
       item ->> '$.snippet.title' AS title, item ->> '$.snippet.publishedAt' AS published_text,
       item ->> '$.snippet.description' AS description, (item -> '$.snippet.tags')::VARCHAR[] AS tags,
       item ->> '$.statistics.commentCount' AS comment_count,
       item ->> '$.statistics.favoriteCount' AS favorite_count,
       item ->> '$.statistics.likeCount' AS like_count, item ->> '$.statistics.viewCount' AS view_count,
       item ->> '$.contentDetails.duration' AS duration, item ->> '$.contentDetails.definition' AS definition,
       item ->> '$.contentDetails.caption' AS caption
FROM ({_explode_items_sql("video_responses")})
"""

_VIDEOS_WITH_TEXT = rf"""
SELECT item ->> 'id' AS video_id, item ->> '$.snippet.channelTitle' AS channel_title,
       item ->> '$.snippet.title' AS title,
       CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
             AND stamp[:4] <> '0000' THEN TRY_CAST(stamp[:-2] AS TIMESTAMP) END AS published_at,
       dayname(published_at) AS published_day, {_parse_count_sql("viewCount")} AS view_count,
       {_parse_count_sql("likeCount")} AS like_count, {_parse_count_sql("commentCount")} AS comment_count,
       coalesce(json_array_length(item, '$.snippet.tags'), 0)::INT AS tag_count,
       CASE WHEN regexp_full_match(span, 'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?')
             AND NOT regexp_matches(span, '\d{{10}}')
            THEN list_sum([part[:-2]::BIGINT * [604800, 86400, 3600, 60, 1][strpos('WDHMS', part[-1])]
                           FOR part IN regexp_extract_all(span, '\d+[WDHMS]')])::BIGINT
       END AS duration_seconds,
       like_count::DOUBLE * 1000 / nullif(view_count, 0) AS like_ratio,
       comment_count::DOUBLE * 1000 / nullif(view_count, 0) AS comment_ratio, length(title)::INT AS title_length,
       item ->> '$.snippet.description' AS description, (item -> '$.snippet.tags')::VARCHAR[] AS tags
FROM (SELECT item, item ->> '$.snippet.publishedAt' AS stamp, item ->> '$.contentDetails.duration' AS span
      FROM ({_latest_items_sql("video_responses")}))
"""

VIDEO_FEATURES = f"SELECT * EXCLUDE (description, tags) FROM ({_VIDEOS_WITH_TEXT})"

NEWEST_VIDEO_STATISTICS = f"""
SELECT item ->> 'id' AS video_id, response_id, fetched_at, item ->> '$.snippet.title' AS title,
       {_parse_count_sql("viewCount")} AS view_count, {_parse_count_sql("likeCount")} AS like_count,
       {_parse_count_sql("commentCount")} AS comment_count
FROM ({_latest_items_sql("video_responses")})
"""

_VIEWED = f"SELECT * FROM ({VIDEO_FEATURES}) WHERE view_count IS NOT NULL"

FLATTEN_COMMENTS = f"""
SELECT video_id, [item ->> '$.snippet.topLevelComment.snippet.textOriginal' FOR item IN items[:10]] AS comments,
       least(len(items), 10)::INT AS comments_kept
FROM ({_usable_responses_sql("comment_responses")}) QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY {_NEWEST}) = 1
"""

_LISTINGS = f"""
SELECT DISTINCT channel_id, channel_name, playlist_id, item ->> '$.contentDetails.videoId' AS video_id
FROM (SELECT playlist_id, unnest(items) AS item FROM ({_usable_responses_sql("playlist_responses")}))
JOIN ({FLATTEN_CHANNELS}) USING (playlist_id) WHERE video_id IS NOT NULL
"""

VIDEO_CATALOG_INGEST = f"""
SELECT channel_id, video_id, channel_name, playlist_id, title, published_at, view_count,
       comments_kept IS NOT NULL AS has_comments, comments_kept
FROM ({_LISTINGS}) JOIN ({VIDEO_FEATURES}) USING (video_id) LEFT JOIN ({FLATTEN_COMMENTS}) USING (video_id)
"""

VIDEO_CATALOG_GAPS = f"""
SELECT * FROM (
    SELECT DISTINCT video_id, video_id IN (SELECT video_id FROM ({VIDEO_FEATURES})) AS has_details,
           video_id IN (SELECT video_id FROM ({FLATTEN_COMMENTS})) AS has_comments
    FROM ({_LISTINGS}))
WHERE NOT (has_details AND has_comments)
"""

VIDEO_TABLES_EXPORT = f"""
SELECT 'videos' AS dataset, video_id AS record_id, nullif(title, '') AS title,
       nullif(description, '') AS description, published_at, view_count, tags AS text_list
FROM ({_VIDEOS_WITH_TEXT})
UNION ALL SELECT 'channels', channel_id, nullif(channel_name, ''), NULL, NULL, views, NULL
FROM ({FLATTEN_CHANNELS})
UNION ALL SELECT 'comments', video_id, NULL, NULL, NULL, NULL, comments FROM ({FLATTEN_COMMENTS})
"""

CHANNEL_RANKING = f"""
SELECT channel_id, channel_name, subscribers, views, rank() OVER (ORDER BY subscribers DESC NULLS LAST) AS rank_no,
       {_format_label_sql("subscribers", 1000, "K")} AS subscribers_label, {_format_label_sql("views", 1000000, "M")} AS views_label
FROM ({FLATTEN_CHANNELS})
"""

CHANNEL_EFFICIENCY = f"""
SELECT channel_id, channel_name, views / nullif(subscribers, 0) / nullif(total_videos, 0) AS efficiency,
       rank() OVER (ORDER BY efficiency DESC NULLS LAST) AS rank_no
FROM ({FLATTEN_CHANNELS})
"""

LATEST_VIDEOS_PER_CHANNEL = f"""
SELECT video_id, channel_title,
       (row_number() OVER (PARTITION BY channel_title ORDER BY published_at DESC, video_id))::INT AS recency_no,
       published_at, view_count
FROM ({VIDEO_FEATURES}) WHERE published_at IS NOT NULL QUALIFY recency_no <= 50
"""

VIEWS_BY_CHANNEL = f"""
SELECT channel_title, count(*) AS video_count, q1, median_views, q3,
       min(view_count) FILTER (inside) AS whisker_low, max(view_count) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (SELECT *, quantile_cont(view_count::DOUBLE, 0.25) OVER channel AS q1,
             quantile_cont(view_count::DOUBLE, 0.5) OVER channel AS median_views,
             quantile_cont(view_count::DOUBLE, 0.75) OVER channel AS q3,
             view_count BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM ({_VIEWED}) WINDOW channel AS (PARTITION BY channel_title))
GROUP BY channel_title, q1, median_views, q3
"""

VIEWS_DENSITY_BY_CHANNEL = f"""
SELECT channel_title, grid_no::INT AS grid_no, max(grid_views) AS grid_views,
       if(avg(kernel) < 1e-30, 0, avg(kernel)) AS density
FROM (SELECT *, low - 2 * h + grid_no * (high - low + 4 * h) / 99 AS grid_views,
             exp(-pow((grid_views - view_count) / h, 2) / 2) / h / sqrt(2 * pi()) AS kernel
      FROM (SELECT channel_title, view_count, min(view_count) OVER channel AS low,
                   max(view_count) OVER channel AS high, unnest(range(100)) AS grid_no,
                   stddev_samp(view_count) OVER channel * pow(count(*) OVER channel, -0.2) AS h
            FROM ({_VIEWED}) WINDOW channel AS (PARTITION BY channel_title))
      WHERE low < high)
GROUP BY 1, 2
"""

UPLOADS_BY_WEEKDAY_CHANNEL = f"""
SELECT channel_title, published_day, count(*) AS upload_count
FROM ({VIDEO_FEATURES}) WHERE published_day IS NOT NULL GROUP BY ALL
"""

UPLOADS_BY_WEEKDAY = f"""
SELECT day_no, published_day, sum(upload_count)::BIGINT AS upload_count
FROM (SELECT range::INT AS day_no, dayname(DATE '2023-12-31' + day_no) AS published_day FROM range(1, 8))
LEFT JOIN ({UPLOADS_BY_WEEKDAY_CHANNEL}) USING (published_day) GROUP BY ALL
"""

UPLOAD_SCHEDULE = "SELECT channel_title, {} FROM ({}) GROUP BY 1".format(
    ", ".join(
        f"count(*) FILTER (isodow(published_at) = {iso_weekday}) AS {day}"
        for iso_weekday, day in enumerate(
            "monday tuesday wednesday thursday friday saturday sunday".split(), 1
        )
    ),
    VIDEO_FEATURES,
)

DURATION_HISTOGRAM = f"""
SELECT channel_title, bin_start, bin_start + 100 AS bin_end, count(*) AS video_count
FROM (SELECT channel_title, min(duration_seconds) OVER () AS low,
             greatest(ceil((max(duration_seconds) OVER () - low) / 100)::BIGINT, 1) AS bins,
             low + 100 * least((duration_seconds - low) // 100, bins - 1) AS bin_start
      FROM ({VIDEO_FEATURES}) WHERE duration_seconds < 7200)
GROUP BY ALL
"""

DURATION_VS_ENGAGEMENT = f"""
SELECT channel_title, metric, count(*) AS video_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
FROM (SELECT channel_title, duration_seconds AS x, unnest([view_count, like_count, comment_count]) AS y,
             unnest(['view_count', 'like_count', 'comment_count']) AS metric
      FROM ({VIDEO_FEATURES}))
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
"""

ENGAGEMENT_VS_VIEWS = f"""
WITH points AS (
    SELECT *, regr_slope(y, x) OVER line AS slope, regr_intercept(y, x) OVER line AS intercept
    FROM (SELECT view_count AS y, unnest([like_count, comment_count]) AS x,
                 unnest(['like_count', 'comment_count']) AS predictor
          FROM ({_VIEWED}))
    WHERE x IS NOT NULL WINDOW line AS (PARTITION BY predictor)),
fits AS (
    SELECT predictor, count(*) AS n, max(slope) AS slope, max(intercept) AS intercept, min(x) AS low,
           max(x) AS high, avg(x) AS centre, regr_sxx(y, x) AS spread,
           sqrt(sum(pow(y - points.intercept - points.slope * x, 2)) / (count(*) - 2)) AS s
    FROM points GROUP BY 1 HAVING count(*) > 2 AND min(x) < max(x))
SELECT * EXCLUDE (margin), fitted - margin AS band_low, fitted + margin AS band_high
FROM (SELECT predictor, grid_no, n AS video_count, slope, intercept, low + (high - low) / 99 * grid_no AS grid_x,
             intercept + slope * grid_x AS fitted,
             1.959963985 * s * sqrt(1 / n + pow(grid_x - centre, 2) / spread) AS margin
      FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM fits))
"""

RATIOS_VS_VIEWS = f"""
SELECT metric, channel_title, ratio_bin, views_bin, count(*) AS video_count
FROM (SELECT *, {_double_bin_sql("rate")} AS ratio_bin, {_double_bin_sql("views")} AS views_bin
      FROM (SELECT channel_title, view_count::DOUBLE AS views, unnest([like_ratio, comment_ratio]) AS rate,
                   unnest(['like_ratio', 'comment_ratio']) AS metric
            FROM ({VIDEO_FEATURES}))
      WHERE rate IS NOT NULL WINDOW plot AS (PARTITION BY metric))
GROUP BY ALL
"""

TITLE_LENGTH_VS_VIEWS = _views_grid_sql("title_length", "length_bin")

TAGS_VS_VIEWS = _views_grid_sql("tag_count", "tags_bin")

DURATION_VS_VIEWS = _views_grid_sql("duration_seconds", "duration_bin")

VIDEO_FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT video_id, name, v::DOUBLE AS v
    FROM ({VIDEO_FEATURES} UNION ALL BY NAME SELECT NULL AS title) UNPIVOT INCLUDE NULLS (v FOR name IN (
        view_count, like_count, comment_count, tag_count, duration_seconds, like_ratio, comment_ratio,
        title_length)))
SELECT *, abs(r) AS abs_r, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, col_a, col_b) AS rank_no
FROM (SELECT col_a, col_b, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
             count(x) AS pair_count
      FROM (SELECT a.name AS col_a, b.name AS col_b, if(b.v IS NULL, NULL, a.v) AS x,
                   if(a.v IS NULL, NULL, b.v) AS y
            FROM cells a JOIN cells b ON a.video_id IS NOT DISTINCT FROM b.video_id WHERE a.name < b.name)
      GROUP BY 1, 2)
"""

TITLE_WORDS_WITHOUT_STOPWORDS = f"""
SELECT video_id, (row_number() OVER (PARTITION BY video_id ORDER BY place) - 1)::INT AS word_pos, piece AS word
FROM (SELECT video_id, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place
      FROM (SELECT video_id, regexp_extract_all(title, {_PIECE}) AS pieces FROM ({VIDEO_FEATURES})))
WHERE piece NOT IN (SELECT word FROM stop_words)
"""

_TITLES = f"SELECT 0 AS grp, title AS txt FROM ({VIDEO_FEATURES})"
_COMMENTS = f"SELECT 0 AS grp, unnest(comments) AS txt FROM ({FLATTEN_COMMENTS})"
_CHANNEL_COMMENTS = f"""
SELECT channel_title AS grp, unnest(comments) AS txt
FROM ({FLATTEN_COMMENTS}) JOIN ({VIDEO_FEATURES}) USING (video_id)
"""

TITLE_TOPICS = f"SELECT * EXCLUDE (grp) FROM ({_word_cloud_sql(_TITLES)})"

COMMENT_TOPICS = f"SELECT * EXCLUDE (grp) FROM ({_word_cloud_sql(_COMMENTS)})"

COMMENT_TOPICS_BY_CHANNEL = f"SELECT * RENAME (grp AS channel_title) FROM ({_word_cloud_sql(_CHANNEL_COMMENTS)})"

EXACT_COMMENT_WORD_COUNTS = f"SELECT word, count(*) AS occurrences FROM ({_content_words_sql(_COMMENTS)}) GROUP BY 1"

VIDEO_ENGAGEMENT_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS result_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "flatten_channels": FLATTEN_CHANNELS,
        "video_features": VIDEO_FEATURES,
        "flatten_comments": FLATTEN_COMMENTS,
        "channel_ranking": CHANNEL_RANKING,
        "channel_efficiency": CHANNEL_EFFICIENCY,
        "views_by_channel": VIEWS_BY_CHANNEL,
        "views_density_by_channel": VIEWS_DENSITY_BY_CHANNEL,
        "duration_histogram": DURATION_HISTOGRAM,
        "duration_vs_engagement": DURATION_VS_ENGAGEMENT,
        "engagement_vs_views": ENGAGEMENT_VS_VIEWS,
        "ratios_vs_views": RATIOS_VS_VIEWS,
        "title_length_vs_views": TITLE_LENGTH_VS_VIEWS,
        "tags_vs_views": TAGS_VS_VIEWS,
        "uploads_by_weekday": UPLOADS_BY_WEEKDAY,
        "uploads_by_weekday_channel": UPLOADS_BY_WEEKDAY_CHANNEL,
    }.items()
)

INTERACTION_SCATTER_GRIDS = f"WITH videos AS MATERIALIZED ({VIDEO_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS x_metric, '{y}' AS y_metric, *, count(*) AS video_count
    FROM (SELECT {channel_expr} AS channel_title, {_integer_bin_sql(x)} AS x_bin, {_integer_bin_sql(y)} AS y_bin
          FROM videos WHERE {x} IS NOT NULL AND {y} IS NOT NULL)
    GROUP BY ALL
    """
    for x, y, channel_expr in (
        ("duration_seconds", "like_count", "channel_title"),
        ("duration_seconds", "comment_count", "channel_title"),
        ("like_count", "view_count", "NULL::VARCHAR"),
        ("comment_count", "view_count", "NULL::VARCHAR"),
    )
)

COMMON_VIEWER_QUESTIONS = rf"""
WITH newest AS (SELECT * FROM ({_usable_responses_sql("comment_responses")})
                QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY {_NEWEST}) = 1),
texts AS (SELECT video_id, unnest(items) ->> '$.snippet.topLevelComment.snippet.textOriginal' AS txt FROM newest),
asked AS (SELECT video_id, unnest(list_distinct([
              array_to_string(regexp_extract_all(lower(sentence), '[\pL\pN'']+'), ' ')
              FOR sentence IN regexp_extract_all(txt, '[^.!?\n]*\?')])) AS question
          FROM texts)
SELECT question, count(*) AS comment_count, count(DISTINCT video_id) AS video_count,
       count(DISTINCT channel_title) AS channel_count, rank() OVER (ORDER BY count(*) DESC) AS rank_no
FROM asked LEFT JOIN ({VIDEO_FEATURES}) USING (video_id) WHERE question <> '' GROUP BY 1 HAVING count(*) > 1
"""
