"""Report numbers over the reporting frame (one row per fact row).

Every report is one aggregation.  Those that rank groups do so after grouping,
over at most one row per label, so nothing unbounded is ever ordered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.labels import capitalize
from commentlens.functions.numbers import percent, percent_text
from commentlens.operators.star import UNKNOWN
from commentlens.session import materialize

# Report settings: the high-confidence threshold, histogram bins over [0, 1],
# and the dominant emotion shown when there is none.
HIGH_CONFIDENCE = 0.95
HISTOGRAM_BINS = 20
NO_EMOTION = "N/A"


def _label_groups(frame: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    return frame.groupBy("emotion_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == "positive").alias("positive"),
        F.count_if(label == "negative").alias("negative"),
    )


def report_tiles(frame: DataFrame) -> DataFrame:
    """Total rows, positive and negative shares, and the dominant emotion, in one row."""
    groups = _label_groups(frame)
    labelled = F.col("emotion_label").isNotNull()
    row = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_comments"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positive_count"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("long").alias("negative_count"),
        F.min(F.when(labelled, F.struct((-F.col("n")).alias("rank"), F.col("emotion_label")))).alias("top"),
    )
    dominant = F.coalesce(F.col("top.emotion_label"), F.lit(NO_EMOTION))
    return row.select(
        "total_comments",
        "positive_count",
        "negative_count",
        percent("positive_count", "total_comments").alias("positive_pct"),
        percent("negative_count", "total_comments").alias("negative_pct"),
        dominant.alias("dominant_emotion"),
        capitalize(dominant).alias("dominant_label"),
    )


def total_comments(frame: DataFrame) -> DataFrame:
    """Number of rows, whatever their nulls."""
    return frame.agg(F.count(F.lit(1)).alias("total_comments"))


def sentiment_share(frame: DataFrame) -> DataFrame:
    """Positive and negative counts and their percentages of all rows, 1 place."""
    return report_tiles(frame).select("positive_count", "negative_count", "positive_pct", "negative_pct")


def dominant_emotion(frame: DataFrame) -> DataFrame:
    """The most frequent non-null emotion, ties to the smallest; 'N/A' when none."""
    return report_tiles(frame).select("dominant_emotion")


def channel_sentiment(frame: DataFrame, channels: DataFrame) -> DataFrame:
    """Videos, comments, sentiment shares and dominant emotion per channel.

    ``channels`` names the channel of each ``video_id``; comments without a video
    or a known channel count under 'Unknown'.  Comments are counted per video
    and emotion first, so a hot video or channel is a few rows by the time of the join.
    """
    label = F.col("sentiment_label")
    counts = frame.groupBy("video_id", "emotion_label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(label == "positive").alias("positive"), F.count_if(label == "negative").alias("negative"))
    # One row of each video stands for it, so that summing counts distinct videos.
    first = F.row_number().over(Window.partitionBy("video_id").orderBy("emotion_label")) == 1
    counts = counts.withColumn("videos", (first & F.col("video_id").isNotNull()).cast("long"))
    named = counts.join(channels, "video_id", "left").withColumn("channel", F.coalesce("channel", F.lit(UNKNOWN)))
    sums = ["videos", "n", "positive", "negative"]
    by_emotion = named.groupBy("channel", "emotion_label").agg(*[F.sum(c).alias(c) for c in sums])
    rank = F.when(F.col("emotion_label").isNotNull(), F.struct((-F.col("n")).alias("rank"), "emotion_label"))
    return by_emotion.groupBy("channel").agg(*[F.sum(c).alias(c) for c in sums], F.min(rank).alias("top")).select(
        "channel", "videos", F.col("n").alias("total_comments"), percent("positive", "n").alias("positive_pct"),
        percent("negative", "n").alias("negative_pct"), F.coalesce("top.emotion_label", F.lit(NO_EMOTION)).alias("dominant_emotion"))


def emotion_distribution(frame: DataFrame) -> DataFrame:
    """Rows per emotion label, largest first, with their position."""
    counts = frame.where(F.col("emotion_label").isNotNull()).groupBy("emotion_label").agg(
        F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col("emotion_label").asc())
    return counts.select(F.col("emotion_label").alias("emotion"), "count",
                         F.row_number().over(order).cast("long").alias("position"))


def display_labels(frame: DataFrame) -> DataFrame:
    """Capitalised emotion labels and their share of all rows as text."""
    counts = frame.groupBy("emotion_label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    shares = counts.withColumn("total", total).where(F.col("emotion_label").isNotNull())
    return shares.select(
        F.col("emotion_label").alias("emotion"),
        capitalize("emotion_label").alias("label"),
        percent_text("count", "total").alias("share_text"),
    )


def sentiment_by_hour(frame: DataFrame) -> DataFrame:
    """Rows per hour of day and sentiment, all days pooled."""
    return frame.where(F.col("hour").isNotNull() & F.col("sentiment_label").isNotNull()) \
        .groupBy("hour", "sentiment_label").agg(F.count(F.lit(1)).alias("count"))


def emotion_by_video(frame: DataFrame) -> DataFrame:
    """Rows per video and emotion label."""
    return frame.where(F.col("video_id").isNotNull() & F.col("emotion_label").isNotNull()) \
        .groupBy("video_id", "emotion_label").agg(F.count(F.lit(1)).alias("count"))


def confidence_histogram(frame: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per sentiment and equal-width confidence bin over [0, 1]; 1.0 falls in the last bin."""
    kept = frame.where(F.col("confidence").isNotNull() & F.col("sentiment_label").isNotNull())
    bin_col = F.least(F.floor(F.col("confidence").cast("double") * bins), F.lit(bins - 1)).cast("int")
    return kept.groupBy("sentiment_label", bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("count")).select(
        "sentiment_label", "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_start"), "count")


def confidence_stats(frame: DataFrame) -> DataFrame:
    """Mean, minimum and maximum confidence per sentiment label."""
    return frame.where(F.col("sentiment_label").isNotNull()).groupBy("sentiment_label").agg(
        F.avg(F.col("confidence").cast("double")).alias("mean_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def report_numbers(star: dict[str, DataFrame]) -> DataFrame:
    """Every number of the report, one row each: ``section``, ``label``, ``sublabel``, ``value``.

    A section's numbers are those of the function it is named after.  The fact
    is read once: it is counted per video key and combination of labels, hour and confidence bin
    before the videos are looked up, and the sections' groups are grouping sets over those counts.
    """
    score = F.col("confidence").cast("double")
    place = F.when(score.isNotNull(), F.least(F.floor(score * HISTOGRAM_BINS), F.lit(HISTOGRAM_BINS - 1)))
    cells = (star["fact_sentiment"]
             .groupBy("video_sk", "sentiment_label", "emotion_label", F.hour(F.timestamp_micros("time_sk")).alias("hour"),
                      place.alias("bin"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("confidence").alias("scored"), F.sum(score).alias("total"), F.min(score).alias("min"),
                  F.max(score).alias("max"))
             .join(star["dim_video"].select("video_sk", "video_id"), "video_sk", "left"))
    sentiment, emotion = "sentiment_label", "emotion_label"
    sets = {"sentiment": [sentiment], "emotion": [emotion], "hour": ["hour", sentiment], "video": ["video_id", emotion], "bin": [sentiment, "bin"]}
    columns = [sentiment, emotion, "hour", "video_id", "bin"]
    grouped = materialize(cells.groupingSets([[F.col(c) for c in columns_of] for columns_of in sets.values()], *columns).agg(
        F.grouping_id().alias("grouping"), F.sum("n").alias("n"), (F.sum("total") / F.nullif(F.sum("scored"), F.lit(0))).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max")))

    def of(name: str) -> DataFrame:
        """The groups of one set; its columns are those whose bit is not set."""
        number = sum(1 << i for i, c in enumerate(reversed(columns)) if c not in sets[name])
        return grouped.where(F.col("grouping") == number)

    def section(name: str, rows: DataFrame, label, sublabel, value) -> DataFrame:
        text = [F.lit(None).cast("string") if c is None else c.cast("string") for c in (label, sublabel)]
        return rows.select(F.lit(name).alias("section"), text[0].alias("label"), text[1].alias("sublabel"), value.cast("double").alias("value"))

    def counts(name: str, key: str, label: str, sublabel: str | None = None) -> DataFrame:
        rows = of(key).where(" and ".join(f"{c} is not null" for c in sets[key]))
        return section(name, rows, F.col(label), sublabel and F.col(sublabel), F.col("n"))

    tiles = of("sentiment").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), *[
        F.coalesce(F.sum(F.when(F.col(sentiment) == side, F.col("n"))), F.lit(0)).alias(side) for side in ("positive", "negative")])
    shares = tiles.select(F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(kind).alias("kind"), value.cast("double").alias("value"))
        for side in ("positive", "negative") for kind, value in (("count", F.col(side)), ("pct", percent(side, "all")))])))
    top = of("emotion").where(F.col(emotion).isNotNull()).agg(F.min(F.struct((-F.col("n")).alias("less"), emotion))[emotion].alias("top"))
    spread = of("sentiment").where(F.col(sentiment).isNotNull()).select(sentiment, F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("mean", "min", "max")])))
    return reduce(DataFrame.unionByName, [
        section("total_comments", tiles, None, None, F.col("all")),
        section("sentiment_share", shares, F.col("side"), F.col("kind"), F.col("value")),
        section("dominant_emotion", top, F.coalesce("top", F.lit(NO_EMOTION)), None, F.lit(None)),
        counts("emotion_distribution", "emotion", emotion),
        counts("sentiment_by_hour", "hour", "hour", sentiment),
        counts("emotion_by_video", "video", "video_id", emotion),
        counts("confidence_histogram", "bin", sentiment, "bin"),
        section("confidence_stats", spread, F.col(sentiment), F.col("kind"), F.col("value")),
    ])


def high_confidence(frame: DataFrame, threshold: float = HIGH_CONFIDENCE) -> DataFrame:
    """Rows whose confidence is strictly above the threshold."""
    return frame.where(F.col("confidence") > F.lit(threshold)).select(
        "comment_id", "text_cleaned", "sentiment_label", "confidence", "like_count")


def confident_sample(frame: DataFrame, n: int = 10, threshold: float = HIGH_CONFIDENCE) -> DataFrame:
    """The ``n`` most confident rows above the threshold, ties by comment id."""
    return high_confidence(frame, threshold).orderBy(F.col("confidence").desc(), F.col("comment_id").asc()).limit(n)


# Equivalent SQL (DuckDB): the reporting frame has one row per kept comment, so
# reports that need no cleaned text can be stated over the kept, scored rows.
def _report_sql() -> dict[str, str]:
    from commentlens.plans.silver import SCORED_COMMENTS_SQL

    frame = f"""(SELECT comment_id, video_id, sentiment_label, emotion_label, emotion_score AS confidence,
        like_count, hour(published_at) AS hour FROM ({SCORED_COMMENTS_SQL}) silver) frame"""
    tenths = "CAST(((2000 * {part} + n) // (2 * n)) / 10.0 AS DECIMAL(5,1))"
    share = f"""SELECT positive_count, negative_count,
       CASE WHEN n > 0 THEN {tenths.format(part='positive_count')} END AS positive_pct,
       CASE WHEN n > 0 THEN {tenths.format(part='negative_count')} END AS negative_pct
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
             count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count FROM {frame}) c"""
    return {
        "total_comments": f"SELECT count(*) AS total_comments FROM {frame}",
        "sentiment_share": share,
        "dominant_emotion": f"""SELECT coalesce((SELECT emotion_label FROM {frame} WHERE emotion_label IS NOT NULL
        GROUP BY emotion_label ORDER BY count(*) DESC, emotion_label LIMIT 1), 'N/A') AS dominant_emotion""",
        "emotion_distribution": f"""SELECT emotion_label AS emotion, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, emotion_label) AS position
FROM {frame} WHERE emotion_label IS NOT NULL GROUP BY emotion_label""",
        "sentiment_by_hour": f"""SELECT hour, sentiment_label, count(*) AS count FROM {frame}
WHERE hour IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY hour, sentiment_label""",
        "emotion_by_video": f"""SELECT video_id, emotion_label, count(*) AS count FROM {frame}
WHERE video_id IS NOT NULL AND emotion_label IS NOT NULL GROUP BY video_id, emotion_label""",
        "confidence_histogram": f"""SELECT sentiment_label, bin, bin / 20.0 AS bin_start, count(*) AS count
FROM (SELECT sentiment_label, CAST(least(floor(CAST(confidence AS DOUBLE) * 20), 19) AS INTEGER) AS bin
      FROM {frame} WHERE confidence IS NOT NULL AND sentiment_label IS NOT NULL) b
GROUP BY sentiment_label, bin""",
        "confidence_stats": f"""SELECT sentiment_label, avg(CAST(confidence AS DOUBLE)) AS mean_confidence,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM {frame} WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label""",
    }


REPORT_SQL = _report_sql()
TOTAL_COMMENTS_SQL = REPORT_SQL["total_comments"]
SENTIMENT_SHARE_SQL = REPORT_SQL["sentiment_share"]
DOMINANT_EMOTION_SQL = REPORT_SQL["dominant_emotion"]
EMOTION_DISTRIBUTION_SQL = REPORT_SQL["emotion_distribution"]
SENTIMENT_BY_HOUR_SQL = REPORT_SQL["sentiment_by_hour"]
EMOTION_BY_VIDEO_SQL = REPORT_SQL["emotion_by_video"]
CONFIDENCE_HISTOGRAM_SQL = REPORT_SQL["confidence_histogram"]
CONFIDENCE_STATS_SQL = REPORT_SQL["confidence_stats"]


# Equivalent SQL (DuckDB) of the headline tiles and the label display forms.
def _display_sql() -> dict[str, str]:
    from commentlens.plans.silver import SCORED_COMMENTS_SQL

    frame = f"(SELECT sentiment_label, emotion_label FROM ({SCORED_COMMENTS_SQL}) silver) frame"
    tenths = "((2000 * {part} + n) // (2 * n))"
    pct = "CASE WHEN n > 0 THEN CAST(" + tenths + " / 10.0 AS DECIMAL(5,1)) END"
    dominant = f"""coalesce((SELECT emotion_label FROM {frame} WHERE emotion_label IS NOT NULL
        GROUP BY emotion_label ORDER BY count(*) DESC, emotion_label LIMIT 1), 'N/A')"""
    return {
        "report_tiles": f"""SELECT n AS total_comments, {pct.format(part='p')} AS positive_pct,
       {pct.format(part='q')} AS negative_pct, d AS dominant_emotion,
       upper(substr(d, 1, 1)) || lower(substr(d, 2)) AS dominant_label
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE sentiment_label = 'positive') AS p,
             count(*) FILTER (WHERE sentiment_label = 'negative') AS q, {dominant} AS d FROM {frame}) c""",
        "display_labels": f"""SELECT emotion_label AS emotion,
       upper(substr(emotion_label, 1, 1)) || lower(substr(emotion_label, 2)) AS label,
       CAST(CAST({tenths.format(part='c')} / 10.0 AS DECIMAL(18,1)) AS VARCHAR) || '%' AS share_text
FROM (SELECT emotion_label, count(*) AS c, sum(count(*)) OVER () AS n FROM {frame} GROUP BY emotion_label) g
WHERE emotion_label IS NOT NULL""",
    }


DISPLAY_SQL = _display_sql()
REPORT_TILES_SQL = DISPLAY_SQL["report_tiles"]
DISPLAY_LABELS_SQL = DISPLAY_SQL["display_labels"]


# Equivalent SQL (DuckDB): every number of the report, each section from the statement above that it is named after.
REPORT_NUMBERS_SQL = f"""
SELECT 'total_comments' AS section, NULL AS label, NULL AS sublabel, CAST(total_comments AS DOUBLE) AS value FROM ({TOTAL_COMMENTS_SQL}) t
UNION ALL SELECT 'sentiment_share', 'positive', 'count', positive_count FROM ({SENTIMENT_SHARE_SQL}) s
UNION ALL SELECT 'sentiment_share', 'negative', 'count', negative_count FROM ({SENTIMENT_SHARE_SQL}) s
UNION ALL SELECT 'sentiment_share', 'positive', 'pct', positive_pct FROM ({SENTIMENT_SHARE_SQL}) s
UNION ALL SELECT 'sentiment_share', 'negative', 'pct', negative_pct FROM ({SENTIMENT_SHARE_SQL}) s
UNION ALL SELECT 'dominant_emotion', dominant_emotion, NULL, NULL FROM ({DOMINANT_EMOTION_SQL}) d
UNION ALL SELECT 'emotion_distribution', emotion, NULL, count FROM ({EMOTION_DISTRIBUTION_SQL}) e
UNION ALL SELECT 'sentiment_by_hour', CAST(hour AS VARCHAR), sentiment_label, count FROM ({SENTIMENT_BY_HOUR_SQL}) h
UNION ALL SELECT 'emotion_by_video', video_id, emotion_label, count FROM ({EMOTION_BY_VIDEO_SQL}) v
UNION ALL SELECT 'confidence_histogram', sentiment_label, CAST(bin AS VARCHAR), count FROM ({CONFIDENCE_HISTOGRAM_SQL}) b
UNION ALL SELECT 'confidence_stats', sentiment_label, 'mean', mean_confidence FROM ({CONFIDENCE_STATS_SQL}) m
UNION ALL SELECT 'confidence_stats', sentiment_label, 'min', min_confidence FROM ({CONFIDENCE_STATS_SQL}) m
UNION ALL SELECT 'confidence_stats', sentiment_label, 'max', max_confidence FROM ({CONFIDENCE_STATS_SQL}) m
"""


# Equivalent SQL (DuckDB) of the channel report.
def _channel_sql() -> str:
    from commentlens.operators.star import DIM_VIDEO_TITLES_SQL
    from commentlens.plans.silver import SCORED_COMMENTS_SQL

    share = "CAST((2000 * {0} + count(*)) // (2 * count(*)) / 10.0 AS DECIMAL(5,1))".format
    return f"""
WITH named AS (SELECT coalesce(v.channel, 'Unknown') AS channel, s.video_id, s.sentiment_label, s.emotion_label
               FROM ({SCORED_COMMENTS_SQL}) s LEFT JOIN ({DIM_VIDEO_TITLES_SQL}) v ON v.video_id = s.video_id),
ranked AS (SELECT channel, emotion_label, row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, emotion_label) AS pick
           FROM named WHERE emotion_label IS NOT NULL GROUP BY channel, emotion_label)
SELECT n.channel, count(DISTINCT video_id) AS videos, count(*) AS total_comments,
       {share("count(*) FILTER (sentiment_label = 'positive')")} AS positive_pct,
       {share("count(*) FILTER (sentiment_label = 'negative')")} AS negative_pct,
       coalesce(any_value(r.emotion_label), 'N/A') AS dominant_emotion
FROM named n LEFT JOIN ranked r ON r.channel = n.channel AND r.pick = 1 GROUP BY n.channel"""


CHANNEL_SENTIMENT_SQL = _channel_sql()
