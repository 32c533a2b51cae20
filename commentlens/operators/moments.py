"""Comments in time: what a video was called when a comment was written, and its busiest hour.

Both look at a video's comments in order of time.  A video that holds a large share of all
comments is cut into slices of time, each a task of its own, with what a slice needs
to know of its neighbours added to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.times import epoch_micros
from commentlens.operators.star import UNKNOWN

HOUR = 3_600_000_000  # in microseconds


def _slice(micros: Column, length: int) -> Column:
    return F.floor(micros / length)


def title_when_commented(silver: DataFrame, hits: DataFrame, length: int = 6 * HOUR) -> DataFrame:
    """Each comment with the title and channel that the latest search before it gave its video.

    ``hits`` has ``video_id``, ``title``, ``channel``, ``fetched_at``, ``search_id``
    and ``position``.  Of searches at the same time the smallest id counts, then the first position.  Comments
    without an earlier search, video or time get 'Unknown'.
    """
    comments = silver.select("comment_id", "video_id", "published_at")
    placed = F.col("video_id").isNotNull() & F.col("published_at").isNotNull()
    first = F.min(F.struct("search_id", "position", "title", "channel", F.col("fetched_at").alias("searched_at")))
    # One hit for each video and time; null times can't be before anything.
    known = (hits.where("video_id is not null and fetched_at is not null").groupBy("video_id", epoch_micros("fetched_at").alias("at"))
             .agg(first.alias("hit")).withColumn("slice", _slice(F.col("at"), length)))
    timed = comments.where(placed).withColumn("at", epoch_micros("published_at")).withColumn("slice", _slice(F.col("at"), length))

    # What each slice begins with: the last hit of all slices before it.  A video has few slices, whatever it has of comments.
    last = known.groupBy("video_id", "slice").agg(F.max_by("hit", "at").alias("last"))
    slices = timed.select("video_id", "slice").distinct().join(last, ["video_id", "slice"], "full")
    earlier = Window.partitionBy("video_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = slices.select("video_id", "slice", F.last("last", ignorenulls=True).over(earlier).alias("before"))

    both = timed.withColumn("comment", F.lit(True)).unionByName(known.withColumn("comment", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("video_id", "slice").orderBy("at", "comment").rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("latest", F.last("hit", ignorenulls=True).over(so_far)).where("comment")
    found = seen.join(begins, ["video_id", "slice"]).withColumn("hit", F.coalesce("latest", "before")).select(*comments.columns, "hit")
    rest = comments.where(~placed).withColumn("hit", F.lit(None).cast(found.schema["hit"].dataType))
    name = lambda c: F.coalesce(F.col("hit")[c], F.lit(UNKNOWN)).alias(c)
    return found.unionByName(rest).select(*comments.columns, name("title"), name("channel"), F.col("hit.searched_at").alias("searched_at"))


def comment_bursts(silver: DataFrame, span: int = HOUR, length: int = 6 * HOUR) -> DataFrame:
    """Each video's busiest hour that starts at one of its comments: ``burst_start``, ``comments`` and distinct ``authors``.

    The comments of the hour after ``t`` are those before its end less those before
    ``t``, both read off one running count, so dense hours cost no more than others.
    Each slice also gets the times of the hour that follows it.
    """
    comments = silver.where("video_id is not null and published_at is not null").select("video_id", "author", epoch_micros("published_at").alias("at"))
    times = comments.groupBy("video_id", "at").agg(F.count(F.lit(1)).alias("n"))
    own = _slice(F.col("at"), length)
    dealt = times.withColumn("own", own).withColumn("slice", F.explode(F.array_distinct(F.array(own, _slice(F.col("at") - span, length)))))
    starts = F.col("own") == F.col("slice")
    marks = F.array(F.struct(F.col("at").alias("mark"), F.lit(1).alias("sign"), "n"),
                    F.struct((F.col("at") + span).alias("mark"), F.lit(0).alias("sign"), F.lit(0).cast("long").alias("n")))
    events = dealt.select("video_id", "slice", "at", starts.alias("starts"), F.inline(marks))
    before = Window.partitionBy("video_id", "slice").orderBy("mark", "sign").rowsBetween(Window.unboundedPreceding, -1)
    counted = events.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where("starts")
    hours = counted.groupBy("video_id", "slice", "at").agg(F.sum(F.when(F.col("sign") == 0, F.col("before")).otherwise(-F.col("before"))).alias("comments"))
    best = hours.groupBy("video_id").agg(F.min(F.struct((-F.col("comments")).alias("less"), "at")).alias("best"))
    busiest = best.select("video_id", F.col("best.at").alias("start"), (-F.col("best.less")).alias("comments"))
    within = comments.join(busiest, "video_id").where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + span))
    return within.groupBy("video_id", "start", "comments").agg(F.count_distinct("author").alias("authors")).select(
        "video_id", F.timestamp_micros("start").alias("burst_start"), "comments", "authors")


# Equivalent SQL (DuckDB), comparing every comment with every search or comment of its video.
def _moments_sql() -> dict[str, str]:
    from commentlens.plans.silver import SCORED_COMMENTS_SQL
    from commentlens.sources.pages import FLATTEN_VIDEOS_SQL

    return {
        "title_when_commented": f"""
SELECT comment_id, video_id, published_at, coalesce(title, 'Unknown') AS title, coalesce(channel, 'Unknown') AS channel, searched_at
FROM (SELECT c.comment_id, c.video_id, c.published_at, h.title, h.channel, h.searched_at,
             row_number() OVER (PARTITION BY c.comment_id ORDER BY h.searched_at DESC NULLS LAST, h.search_id, h.position) AS pick
      FROM ({SCORED_COMMENTS_SQL}) c
      LEFT JOIN (SELECT v.*, timezone('UTC', s.fetched_at) AS searched_at FROM ({FLATTEN_VIDEOS_SQL}) v JOIN search_pages s USING (search_id)) h
        ON h.video_id = c.video_id AND h.searched_at <= c.published_at) ranked
WHERE pick = 1""",
        "comment_bursts": f"""
WITH silver AS (SELECT video_id, author, published_at FROM ({SCORED_COMMENTS_SQL}) s WHERE video_id IS NOT NULL AND published_at IS NOT NULL),
hours AS (SELECT a.video_id, a.published_at AS burst_start, count(*) AS comments, count(DISTINCT b.author) AS authors
          FROM (SELECT DISTINCT video_id, published_at FROM silver) a JOIN silver b
            ON b.video_id = a.video_id AND b.published_at >= a.published_at AND b.published_at < a.published_at + INTERVAL 1 HOUR
          GROUP BY a.video_id, a.published_at)
SELECT video_id, burst_start, comments, authors
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY comments DESC, burst_start) AS pick FROM hours) ranked WHERE pick = 1""",
    }


MOMENTS_SQL = _moments_sql()
TITLE_WHEN_COMMENTED_SQL = MOMENTS_SQL["title_when_commented"]
COMMENT_BURSTS_SQL = MOMENTS_SQL["comment_bursts"]
