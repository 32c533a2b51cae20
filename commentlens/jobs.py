"""Named jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the comment tables
(``comment_log``, ``bronze_comments``, ``thread_pages``, ``search_pages``,
``emotion_scores``, ``daily_stats_stored`` and ``daily_sentiment_stored``, one Parquet file each), runs one
stage or report over the whole tables and returns its result as a DataFrame.
Jobs that store tables write them to a fresh folder under the session's
checkpoint folder and return what they read back.  Run times default to the
moment the job is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions import text as T
from commentlens.functions.labels import sentiment_label as sentiment_label_of
from commentlens.functions.labels import sentiment_score as sentiment_score_of
from commentlens.functions.numbers import rounded_mean as rounded_mean_of
from commentlens.functions.times import calendar_parts as calendar_parts_of
from commentlens.functions.times import comment_date as comment_date_of
from commentlens.functions.times import format_iso_utc, parse_timestamp
from commentlens.functions.times import is_weekend as is_weekend_of
from commentlens.operators import daily as D
from commentlens.operators import emotions, feeds, history, keywords, moments, reports, star, summaries
from commentlens.operators.dedup import dedup_comments as dedup_of
from commentlens.operators.scoring import attach_scores as attach_scores_of
from commentlens.operators.scoring import lexicon_model, scoring_udf, score_emotions as score_emotions_of
from commentlens.plans import bronze as B
from commentlens.plans import daily as DP
from commentlens.plans import gold as G
from commentlens.plans import run as R
from commentlens.plans import silver as S
from commentlens.plans import star_updates as SU
from commentlens.schemas import BRONZE, BRONZE_FIELDS, DAILY, DAILY_SENTIMENT, MESSAGE_FIELDS, SILVER
from commentlens.session import materialize, new_work_dir, prepare, run_time
from commentlens.sources import pages as P
from commentlens.sources import tables as TB
from commentlens.sources.log import decode_messages as decode_of
from commentlens.sources.log import drop_missing_ids as drop_missing_of
from commentlens.sources.log import encode_message, publish, read_log
from commentlens.streaming import daily as SD
from commentlens.streaming import ingest as ST

LOG_TABLE = "comment_log"
BRONZE_TABLE = "bronze_comments"
SCORES_TABLE = "emotion_scores"
THREADS_TABLE = "thread_pages"
SEARCHES_TABLE = "search_pages"
LABELLED_TABLE = "labelled_comments"
DAILY_TABLE = "daily_stats_stored"
DAILY_SENTIMENT_TABLE = "daily_sentiment_stored"
# Files that a stream takes at once; a failure repeats one such batch, not the whole log.
FILES_PER_BATCH = 100


# ----------------------------------------------------------------- inputs

def _spark(spark: SparkSession) -> SparkSession:
    return prepare(spark)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_declared(spark, TB.table_path(folder, BRONZE_TABLE), BRONZE)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, TB.table_path(folder, LOG_TABLE))


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_table(spark, folder, SCORES_TABLE)


def _silver(spark: SparkSession, folder: str, scored: bool = True) -> DataFrame:
    scores = _scores(spark, folder) if scored else None
    return S.build_silver(_bronze(spark, folder), scores=scores)


def _stored_silver(spark: SparkSession, folder: str, columns: list[str], scored: bool = True) -> DataFrame:
    """Some columns of silver, computed once and checkpointed, for jobs that read them several times."""
    return materialize(_silver(spark, folder, scored).select(*columns))


def _star(spark: SparkSession, folder: str, *more: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The star schema, and the silver columns that it is made of with ``more`` of them."""
    silver = _stored_silver(spark, folder, [*star.SOURCE_COLUMNS, *more])
    return star.build_star(silver), silver


def _frame(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Columns of the reporting frame; none of the reports needs keys, so silver gives them without a join."""
    return star.report_columns(_silver(spark, folder), columns)


# ------------------------------------------------------------ text cleaning

def _text_job(spark, folder, expr, name) -> DataFrame:
    _spark(spark)
    return _bronze(spark, folder).select("comment_id", "text", expr(F.col("text")).alias(name))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of every bronze row."""
    return _text_job(spark, folder, T.clean_text, "text_cleaned")


def decode_entities(spark: SparkSession, folder: str) -> DataFrame:
    """HTML character references of every bronze text decoded once."""
    return _text_job(spark, folder, T.decode_entities, "decoded")


def strip_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze texts with each tag replaced by a space."""
    return _text_job(spark, folder, T.strip_tags, "stripped")


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze texts without link-like runs."""
    return _text_job(spark, folder, T.strip_urls, "stripped")


def strip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze texts without @mentions and #hashtags."""
    return _text_job(spark, folder, T.strip_mentions, "stripped")


def squash_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze texts with white space collapsed and trimmed."""
    return _text_job(spark, folder, T.squash_whitespace, "squashed")


def lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze texts lower-cased."""
    return _text_job(spark, folder, T.lowercase, "lowered")


def has_url(spark: SparkSession, folder: str) -> DataFrame:
    """Link flag of every raw bronze text."""
    return _text_job(spark, folder, T.has_url, "has_url")


def text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Code-point length of every cleaned bronze text."""
    return _text_job(spark, folder, lambda c: T.text_length(T.clean_text(c)), "text_length")


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Null texts as empty strings; like counts unchanged."""
    _spark(spark)
    return _bronze(spark, folder).select("comment_id", T.fill_text("text").alias("text_filled"), "like_count")


# ------------------------------------------------------------- log and bronze

def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every log message, nothing decoded or dropped."""
    _spark(spark)
    return _log(spark, folder)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages decoded into the seven comment fields."""
    _spark(spark)
    return decode_of(_log(spark, folder))


def drop_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded log messages that carry a comment id."""
    _spark(spark)
    return drop_missing_of(decode_of(_log(spark, folder)))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a bronze table with the decoded log and return it."""
    _spark(spark)
    return B.ingest_or_keep(spark, _log(spark, folder), new_work_dir(spark, "bronze"))


def skip_empty_input(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log over an existing bronze table, which an empty log leaves untouched."""
    _spark(spark)
    path = new_work_dir(spark, "bronze")
    TB.parquet_sink(_bronze(spark, folder), path)
    return B.ingest_or_keep(spark, _log(spark, folder), path)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages that bronze can't take, each with the reason, stored beside bronze for replay."""
    _spark(spark)
    path = new_work_dir(spark, "sorted-log")
    B.sort_messages(spark, _log(spark, folder), path)
    return B.rejected_messages(spark, path)


def log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of log offsets per partition, with the number of offsets missing before each."""
    _spark(spark)
    return feeds.log_runs(_log(spark, folder))


def stamp_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with the run's processing time replacing their stamp."""
    _spark(spark)
    bronze = _bronze(spark, folder)
    return B.stamp_processed(bronze.withColumnRenamed("processed_at", "bronze_processed_at"), run_time()) \
        .select("comment_id", "bronze_processed_at", "processed_at")


def log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Message count and a preview of the first three messages."""
    _spark(spark)
    return feeds.log_audit(_log(spark, folder))


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze over an earlier table in a folder and read it back."""
    _spark(spark)
    path = new_work_dir(spark, "bronze")
    TB.parquet_sink(B.bronze_rows(_log(spark, folder), run_time()), path)
    TB.parquet_sink(_bronze(spark, folder), path)
    return spark.read.parquet(path)


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze read with its declared schema."""
    _spark(spark)
    return TB.parquet_scan(spark, TB.table_path(folder, BRONZE_TABLE))


def bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the log as a stream into bronze, run twice from one checkpoint."""
    _spark(spark)
    work = new_work_dir(spark, "bronze-stream")
    for _ in range(2):
        stream = ST.read_log_stream(spark, **ST.landed(spark, TB.table_path(folder, LOG_TABLE)), max_files_per_trigger=FILES_PER_BATCH)
        query = ST.bronze_stream(stream, f"{work}/bronze", f"{work}/checkpoint")
        query.awaitTermination()
    return TB.read_declared(spark, f"{work}/bronze", BRONZE)


# ------------------------------------------------------------------- silver

def dedup_comments(spark: SparkSession, folder: str) -> DataFrame:
    """One bronze row per comment id: latest fetch, then most likes."""
    _spark(spark)
    return dedup_of(_bronze(spark, folder)).select(*BRONZE_FIELDS)


def comment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every bronze comment, with the time it held."""
    _spark(spark)
    return history.comment_history(_bronze(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Publication and fetch times of bronze rows parsed to UTC timestamps."""
    _spark(spark)
    return _bronze(spark, folder).select(
        "comment_id", "published_at", "fetched_at",
        parse_timestamp("published_at").alias("published_ts"), parse_timestamp("fetched_at").alias("fetched_ts"))


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stored emotion label and score of each deduplicated comment."""
    _spark(spark)
    return attach_scores_of(dedup_of(_bronze(spark, folder)).select("comment_id"), _scores(spark, folder))


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of each comment from its emotion."""
    scored = attach_scores(spark, folder)
    return scored.select("comment_id", "emotion_label", sentiment_label_of("emotion_label").alias("sentiment_label"))


def sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Signed sentiment score of each comment."""
    scored = attach_scores(spark, folder).withColumn("sentiment_label", sentiment_label_of("emotion_label"))
    return scored.select("comment_id", "sentiment_label", "emotion_score",
                         sentiment_score_of("sentiment_label", "emotion_score").alias("sentiment_score"))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a silver table built from bronze and stored scores, and return it."""
    _spark(spark)
    path = new_work_dir(spark, "silver")
    S.silver_build(spark, _bronze(spark, folder), path, scores=_scores(spark, folder))
    return TB.read_declared(spark, path, SILVER)


def silver_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen silver columns."""
    _spark(spark)
    return _silver(spark, folder)


def tag_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every silver comment."""
    _spark(spark)
    return _silver(spark, folder, scored=False).select("comment_id", "language")


def score_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Emotion of every deduplicated comment by the stand-in word-count classifier."""
    _spark(spark)
    comments = S.enrich(dedup_of(_bronze(spark, folder)).drop("processed_at"), run_time())
    return score_emotions_of(comments, lexicon_model, max_tokens=None)


def score_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Silver scored by a model loaded once per worker, 16 texts per call, 512 tokens per text."""
    _spark(spark)
    silver = S.build_silver(_bronze(spark, folder), model=lexicon_model, batch_size=16, max_tokens=512)
    return silver.select("comment_id", "text_cleaned", "emotion_label", "emotion_score", "sentiment_label")


def _batches(bronze: DataFrame) -> list[DataFrame]:
    """Bronze in three batches cut by processing time, as it would arrive."""
    cuts = bronze.select(F.unix_micros("processed_at").alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.01)
    stamp, bounds = F.col("processed_at"), [F.timestamp_micros(F.lit(int(t))) for t in cuts]
    if not bounds:
        return [bronze]
    return [bronze.where(c) for c in (stamp.isNull() | (stamp <= bounds[0]), (stamp > bounds[0]) & (stamp <= bounds[1]), stamp > bounds[1])]


def silver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built by merging bronze in three batches, each picked up from what is stored."""
    _spark(spark)
    path, scores = new_work_dir(spark, "silver-state"), _scores(spark, folder)
    for batch in _batches(_bronze(spark, folder)):
        S.SilverState(spark, path).merge(batch, scores, None, run_time())
    rows = S.SilverState(spark, path).rows()
    return TB.empty_frame(spark, SILVER) if rows is None else S.silver_from_state(rows)


def gold_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema kept current over three batches of bronze; its fact with the video and author that its keys name."""
    _spark(spark)
    path, scores = new_work_dir(spark, "star-state"), _scores(spark, folder)
    for batch in _batches(_bronze(spark, folder)):
        SU.StarState(spark, path).merge(batch, scores, None, run_time())
    return star.named_fact(SU.StarState(spark, path).star())


def train_emotion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train an emotion model on the labelled comments and store it; what it says of every fifth example, which it never saw."""
    _spark(spark)
    examples = TB.read_table(spark, folder, LABELLED_TABLE).withColumn("text_cleaned", T.clean_text("text"))
    work, held_out = new_work_dir(spark, "emotion-model"), F.col("example_id") % 5 == 0
    emotions.store_model(spark, emotions.train(examples.where(~held_out)), f"{work}/model")
    model = emotions.stored_model(spark, f"{work}/model")
    if model is None:
        return examples.limit(0).select("example_id", F.lit(None).cast("string").alias("emotion_label"), F.lit(None).cast("float").alias("emotion_score"))
    seen = examples.where(held_out)
    scored = seen.select("example_id", scoring_udf(model)("text_cleaned").alias("s")).select("example_id", "s.emotion_label", "s.emotion_score")
    scored.write.parquet(f"{work}/held_out")
    scored = spark.read.parquet(f"{work}/held_out")
    emotions.held_out_accuracy(scored, seen.select("example_id", "emotion_label"), "example_id").write.parquet(f"{work}/accuracy")
    return scored


# ------------------------------------------------------------- time parts

def comment_date(spark: SparkSession, folder: str) -> DataFrame:
    """UTC publication date of each silver comment."""
    _spark(spark)
    return _silver(spark, folder, scored=False).select(
        "comment_id", "published_at", comment_date_of("published_at").alias("comment_date"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, weekday, weekend flag, month, year and ISO week of each silver comment."""
    _spark(spark)
    parts = calendar_parts_of("published_at")
    return _silver(spark, folder, scored=False).select(
        "comment_id", "published_at", *[c.alias(n) for n, c in parts.items()])


def is_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend flag of each silver comment."""
    _spark(spark)
    return _silver(spark, folder, scored=False).select(
        "comment_id", "published_at", is_weekend_of("published_at").alias("is_weekend"))


def format_fetched_at(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch times of stored thread pages as ISO-8601 UTC text."""
    _spark(spark)
    pages = TB.read_table(spark, folder, THREADS_TABLE)
    return pages.select("video_id", "page", "fetched_at", format_iso_utc("fetched_at").alias("fetched_text"))


# ------------------------------------------------------------------ daily

def rounded_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean likes per video, rounded to two places."""
    _spark(spark)
    silver = _silver(spark, folder, scored=False)
    return silver.groupBy("video_id").agg(F.count("like_count").alias("n"),
                                          rounded_mean_of("like_count").alias("mean_likes"))


def daily_video_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-video statistics of silver."""
    _spark(spark)
    return D.daily_video_stats(_silver(spark, folder, scored=False))


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-video statistics with per-sentiment counts."""
    _spark(spark)
    return D.daily_sentiment(_silver(spark, folder)).select(*D.SENTIMENT_COLUMNS)


def regroup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sentiment rows regrouped by video and date."""
    return D.regroup_daily(daily_sentiment(spark, folder))


def sort_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows with their case-blind sort position."""
    _spark(spark)
    return D.sort_daily(D.daily_video_stats(_silver(spark, folder, scored=False)))


def _stored_daily_copy(spark: SparkSession, folder: str) -> str:
    path = new_work_dir(spark, "daily")
    stored = D.as_stored(TB.read_table(spark, folder, DAILY_TABLE))
    DP.write_by_date(stored, path)
    return path


def daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge silver's daily statistics into a copy of the stored daily table."""
    _spark(spark)
    path = _stored_daily_copy(spark, folder)
    DP.upsert_daily(spark, _silver(spark, folder, scored=False), path)
    return DP.read_daily(spark, path).select(*D.STORED_COLUMNS)


def daily_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append silver's daily statistics to a copy of the stored table, or leave it when keys clash."""
    _spark(spark)
    path = _stored_daily_copy(spark, folder)
    try:
        DP.append_daily(spark, D.daily_video_stats(_silver(spark, folder, scored=False)), path)
    except DP.DailyKeyClash:
        pass
    return DP.read_daily(spark, path).select(*D.STORED_COLUMNS)


def daily_sentiment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge silver's daily sentiment counts into the stored ones."""
    _spark(spark)
    path = new_work_dir(spark, "daily-sentiment")
    stored = TB.read_table(spark, folder, DAILY_SENTIMENT_TABLE)
    DP.upsert_sentiment(spark, _silver(spark, folder), stored, path)
    return TB.read_declared(spark, path, DAILY_SENTIMENT)


def video_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of positive and negative comments per video, from the stored daily rows."""
    _spark(spark)
    return D.sentiment_trend(TB.read_table(spark, folder, DAILY_SENTIMENT_TABLE))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per author and day, to spot bursts."""
    _spark(spark)
    return D.author_activity(_silver(spark, folder, scored=False))


def latest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The five latest rows of the daily table after the upsert."""
    return D.latest_daily(daily_upsert(spark, folder))


def log_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics straight from the log, through bronze and silver, in one plan."""
    _spark(spark)
    bronze = B.bronze_rows(_log(spark, folder), run_time())
    return D.daily_video_stats(S.build_silver(bronze))


def daily_stats_live(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics kept current while the log is read as a stream, run twice from one checkpoint."""
    _spark(spark)
    work = new_work_dir(spark, "daily-live")
    for _ in range(2):
        stream = ST.read_log_stream(spark, **ST.landed(spark, TB.table_path(folder, LOG_TABLE)), max_files_per_trigger=FILES_PER_BATCH)
        SD.daily_stream(stream, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return SD.DailyState(spark, f"{work}/state").daily()


def title_when_commented(spark: SparkSession, folder: str) -> DataFrame:
    """Title and channel of each comment's video at the time when the comment was written."""
    _spark(spark)
    searches = TB.read_table(spark, folder, SEARCHES_TABLE)
    hits = P.flatten_videos(searches).join(searches.select("search_id", "fetched_at"), "search_id")
    return moments.title_when_commented(_stored_silver(spark, folder, ["comment_id", "video_id", "published_at"], scored=False), hits)


def comment_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest hour of each video, with its comments and how many people wrote them."""
    _spark(spark)
    return moments.comment_bursts(_stored_silver(spark, folder, ["video_id", "author", "published_at"], scored=False))


def daily_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily rows that are missing, out of date or without comments behind them."""
    _spark(spark)
    stored = TB.read_declared(spark, TB.table_path(folder, DAILY_TABLE), DAILY)
    return D.daily_drift(stored, D.daily_video_stats(_silver(spark, folder, scored=False)))


def period_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Comments, distinct authors and median likes per video and month, from stored daily summaries."""
    _spark(spark)
    path = new_work_dir(spark, "daily-summaries")
    DP.write_by_date(summaries.summarize_days(_silver(spark, folder, scored=False)), path)
    stored = spark.read.schema(summaries.STORED).parquet(path)
    return summaries.period_reach(stored, F.trunc("comment_date", "month").alias("month"))


def video_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each video's comments apart."""
    _spark(spark)
    return keywords.video_keywords(_silver(spark, folder, scored=False))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the chain."""
    _spark(spark)
    log = _log(spark, folder)
    silver = _stored_silver(spark, folder, [*star.SOURCE_COLUMNS, "text_length", "has_url"])
    videos, authors = star.dim_video(silver), star.dim_author(silver)
    fact = star.build_fact(silver, videos, authors)
    path = _stored_daily_copy(spark, folder)
    stored_rows = DP.read_daily(spark, path).count()
    DP.upsert_daily(spark, silver, path)
    stages = [
        ("log_messages", log),
        ("log_decoded", B.bronze_rows(log, run_time())),
        ("bronze", _bronze(spark, folder)),
        ("silver", silver),
        ("fact", fact),
        ("daily_output", DP.read_daily(spark, path)),
    ]
    counts = None
    for name, frame in stages:
        row = frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    stored = spark.range(1).select(F.lit("daily_input").alias("stage"), F.lit(stored_rows).cast("long").alias("row_count"))
    return counts.unionByName(stored)


# ------------------------------------------------------------------- gold

def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension of silver."""
    _spark(spark)
    return star.dim_time(_silver(spark, folder, scored=False))


def dim_video(spark: SparkSession, folder: str) -> DataFrame:
    """Video dimension of silver."""
    _spark(spark)
    return star.dim_video(_silver(spark, folder, scored=False))


def dim_author(spark: SparkSession, folder: str) -> DataFrame:
    """Author dimension of silver."""
    _spark(spark)
    return star.dim_author(_silver(spark, folder, scored=False))


def dimension_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every dimension member in its table's order."""
    _spark(spark)
    return star.dimension_order(_stored_silver(spark, folder, ["published_at", "video_id", "author", "like_count"], scored=False))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of one gold build with its natural value."""
    _spark(spark)
    gold, _ = _star(spark, folder)
    return star.surrogate_keys(gold)


def lookup_time_key(spark: SparkSession, folder: str) -> DataFrame:
    """Time key of each silver comment."""
    _spark(spark)
    return star.lookup_time_key(_silver(spark, folder, scored=False))


def lookup_video_key(spark: SparkSession, folder: str) -> DataFrame:
    """Video key of each silver comment."""
    _spark(spark)
    silver = _stored_silver(spark, folder, ["comment_id", "video_id"], scored=False)
    return star.lookup_video_key(silver, star.dim_video(silver))


def lookup_author_key(spark: SparkSession, folder: str) -> DataFrame:
    """Author key of each silver comment."""
    _spark(spark)
    silver = _stored_silver(spark, folder, ["comment_id", "author", "like_count"], scored=False)
    return star.lookup_author_key(silver, star.dim_author(silver))


def fact_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table's ten columns."""
    _spark(spark)
    gold, _ = _star(spark, folder)
    return gold["fact_sentiment"]


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four gold tables of silver and return the fact."""
    _spark(spark)
    warehouse = new_work_dir(spark, "warehouse")
    G.gold_build(spark, _stored_silver(spark, folder, star.SOURCE_COLUMNS), warehouse)
    return TB.read_warehouse(spark, warehouse, "fact_sentiment")


def rename_author(spark: SparkSession, folder: str) -> DataFrame:
    """The author dimension under the report's column names."""
    _spark(spark)
    return star.rename_author(star.dim_author(_silver(spark, folder, scored=False))).select(
        "author_sk", "author")


def _stored_warehouse(spark: SparkSession, folder: str) -> str:
    """A new warehouse folder with silver and the star schema of the input tables."""
    _spark(spark)
    warehouse = new_work_dir(spark, "warehouse")
    S.silver_build(spark, _bronze(spark, folder), TB.warehouse_path(warehouse, "silver_comments"),
                   scores=_scores(spark, folder))
    G.gold_build(spark, TB.read_warehouse(spark, warehouse, "silver_comments"), warehouse)
    return warehouse


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver and gold, then load them for reporting; returns silver's id and text."""
    return TB.load_star(spark, _stored_warehouse(spark, folder))["silver_text"]


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every number of the report from the stored star schema; the most confident comments are stored beside them."""
    gold = TB.load_star(spark, _stored_warehouse(spark, folder))
    work = new_work_dir(spark, "report")
    frame = star.denormalize_star(gold, gold["silver_text"], ["comment_id", "text_cleaned", "sentiment_label", "confidence", "like_count"])
    reports.confident_sample(frame).write.parquet(f"{work}/confident_sample")
    reports.report_numbers(gold).write.parquet(f"{work}/numbers")
    return spark.read.parquet(f"{work}/numbers")


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run setup, bronze, silver, gold and daily into a new warehouse; row count per table."""
    _spark(spark)
    warehouse = new_work_dir(spark, "warehouse")
    stored = D.as_stored(TB.read_table(spark, folder, DAILY_TABLE))
    DP.write_by_date(stored, TB.warehouse_path(warehouse, "daily_video_stats"))
    result = R.full_run(spark, warehouse, log=_log(spark, folder), scores=_scores(spark, folder))
    R.record_run(spark, result, warehouse)
    return R.table_counts(spark, warehouse)


def dim_video_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Video dimension with titles and channels from stored search results."""
    _spark(spark)
    searches = TB.read_table(spark, folder, SEARCHES_TABLE)
    videos = star.dim_video(_silver(spark, folder, scored=False))
    return star.dim_video_titles(videos, P.flatten_videos(searches), searches)


# ---------------------------------------------------------------- reports

def denormalize_star(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting frame: fact rows with dimension attributes and cleaned text."""
    _spark(spark)
    gold, silver = _star(spark, folder, "text_cleaned")
    return star.denormalize_star(gold, silver.select("comment_id", "text_cleaned"))


def attach_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of each fact row."""
    _spark(spark)
    gold, silver = _star(spark, folder, "text_cleaned")
    return star.attach_text(gold["fact_sentiment"].select("comment_id"), silver).select("comment_id", "text_cleaned")


def report_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the report."""
    _spark(spark)
    frame = _frame(spark, folder, ["sentiment_label", "emotion_label"])
    return reports.report_tiles(frame).select("total_comments", "positive_pct", "negative_pct", "dominant_emotion",
                                              "dominant_label")


def total_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the reporting frame."""
    _spark(spark)
    return reports.total_comments(_frame(spark, folder, ["comment_id"]))


def sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative counts and shares."""
    _spark(spark)
    return reports.sentiment_share(_frame(spark, folder, ["sentiment_label", "emotion_label"]))


def dominant_emotion(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent emotion label."""
    _spark(spark)
    return reports.dominant_emotion(_frame(spark, folder, ["sentiment_label", "emotion_label"]))


def channel_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Videos, comments, sentiment shares and dominant emotion per channel."""
    _spark(spark)
    searches = TB.read_table(spark, folder, SEARCHES_TABLE)
    channels = star.best_video_hits(P.flatten_videos(searches), searches).select("video_id", F.col("hit_channel").alias("channel"))
    return reports.channel_sentiment(_frame(spark, folder, ["video_id", "sentiment_label", "emotion_label"]), channels)


def emotion_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per emotion label, largest first."""
    _spark(spark)
    return reports.emotion_distribution(_frame(spark, folder, ["emotion_label"]))


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Capitalised emotion labels and their shares as text."""
    _spark(spark)
    return reports.display_labels(_frame(spark, folder, ["emotion_label"]))


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per hour of day and sentiment."""
    _spark(spark)
    return reports.sentiment_by_hour(_frame(spark, folder, ["hour", "sentiment_label"]))


def emotion_by_video(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per video and emotion."""
    _spark(spark)
    return reports.emotion_by_video(_frame(spark, folder, ["video_id", "emotion_label"]))


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence histogram per sentiment, 20 bins."""
    _spark(spark)
    return reports.confidence_histogram(_frame(spark, folder, ["sentiment_label", "confidence"]))


def confidence_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum and maximum confidence per sentiment."""
    _spark(spark)
    return reports.confidence_stats(_frame(spark, folder, ["sentiment_label", "confidence"]))


def high_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with confidence above 0.95."""
    _spark(spark)
    frame = _frame(spark, folder, ["comment_id", "text_cleaned", "sentiment_label", "confidence", "like_count"])
    return reports.high_confidence(frame)


def confident_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most confident rows above 0.95."""
    _spark(spark)
    frame = _frame(spark, folder, ["comment_id", "text_cleaned", "sentiment_label", "confidence", "like_count"])
    return reports.confident_sample(frame)


# ------------------------------------------------------------ API pages

def flatten_threads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per top-level comment of every stored thread page."""
    _spark(spark)
    return P.flatten_threads(TB.read_table(spark, folder, THREADS_TABLE))


def flatten_videos(spark: SparkSession, folder: str) -> DataFrame:
    """One row per video hit of every stored search page."""
    _spark(spark)
    return P.flatten_videos(TB.read_table(spark, folder, SEARCHES_TABLE))


def recent_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, the first five videos published in 2026 or later."""
    _spark(spark)
    return feeds.recent_videos(P.flatten_videos(TB.read_table(spark, folder, SEARCHES_TABLE)))


def cap_per_video(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 comments of each video across its latest page copies."""
    _spark(spark)
    return feeds.cap_per_video(TB.read_table(spark, folder, THREADS_TABLE))


def collect_comments(spark: SparkSession, folder: str) -> DataFrame:
    """One collection round: each search's recent videos with their first comments, published as messages."""
    _spark(spark)
    hits = P.flatten_videos(TB.read_table(spark, folder, SEARCHES_TABLE))
    path = new_work_dir(spark, "collected")
    feeds.collect_comments(hits, TB.read_table(spark, folder, THREADS_TABLE)).write.parquet(f"{path}/comments")
    comments = spark.read.parquet(f"{path}/comments")
    publish(comments.select(encode_message().alias("value")), path=f"{path}/messages")
    return comments


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message per flattened thread comment, published to files and read back."""
    _spark(spark)
    messages = feeds.thread_messages(TB.read_table(spark, folder, THREADS_TABLE))
    path = new_work_dir(spark, "messages")
    publish(messages, path=path)
    return TB.read_declared(spark, path, messages.schema)


def threads_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Thread pages published as messages, which are then ingested into a bronze table."""
    return B.ingest_or_keep(spark, encode_messages(spark, folder), new_work_dir(spark, "bronze"))


def thread_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream stored thread pages into log messages, run twice from one checkpoint, decoded back."""
    _spark(spark)
    work = new_work_dir(spark, "thread-stream")
    schema = TB.read_table(spark, folder, THREADS_TABLE).schema
    for _ in range(2):
        pages = ST.read_pages_stream(spark, schema=schema, **ST.landed(spark, TB.table_path(folder, THREADS_TABLE)),
                                     max_files_per_trigger=FILES_PER_BATCH)
        ST.thread_stream(pages, checkpoint=f"{work}/checkpoint", log_path=f"{work}/log").awaitTermination()
    log = spark.read.schema("value binary").parquet(f"{work}/log")
    return decode_of(log, keep=()).select(*MESSAGE_FIELDS)
