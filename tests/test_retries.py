"""Results stay the same when tasks fail and are retried.

Runs in its own Spark application with task retries allowed, and injects a
failure into the first attempt of every other task, before the dedup shuffle
and after the dense-key numbering.
"""

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import json, os, sys, tempfile
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[4,4]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").config("spark.sql.shuffle.partitions", "6")
             .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="retry-ckpt-")).getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    from commentlens.session import prepare
    from commentlens.operators import daily, star
    from commentlens.plans.silver import build_silver
    from commentlens.schemas import BRONZE
    prepare(spark)
    folder = sys.argv[1]
    failures = tempfile.mkdtemp(prefix="retry-failures-")

    def flaky(values: pd.Series) -> pd.Series:
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
            open(os.path.join(failures, f"{ctx.stageId()}-{ctx.partitionId()}-{os.getpid()}"), "w").close()
            raise RuntimeError("task lost on purpose")
        return values

    def run(inject):
        bronze = spark.read.schema(BRONZE).parquet(folder + "/bronze_comments.parquet").repartition(4)
        if inject:
            bronze = bronze.withColumn("like_count", F.pandas_udf(flaky, "int")("like_count"))
        silver = build_silver(bronze, spark.read.parquet(folder + "/emotion_scores.parquet"),
                              as_of="2026-02-01 00:00:00")
        gold = star.build_star(silver)
        fact = gold["fact_sentiment"]
        if inject:
            fact = fact.withColumn("sentiment_sk", F.pandas_udf(flaky, "long")("sentiment_sk"))
        rows = sorted(map(repr, fact.collect())) + sorted(map(repr, gold["dim_author"].collect()))
        rows += sorted(map(repr, daily.daily_video_stats(silver).collect()))
        return rows

    same = run(False) == run(True)
    print("RESULT " + json.dumps({"same": same, "failures": len(os.listdir(failures))}))
''')


def test_task_retries_keep_results(data_root):
    folder = os.path.join(data_root, "sf0.01")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT, folder], capture_output=True, text=True, env=env,
                          timeout=900)
    lines = [line for line in done.stdout.splitlines() if line.startswith("RESULT ")]
    assert lines, done.stderr[-3000:]
    result = json.loads(lines[-1][len("RESULT "):])
    assert result["failures"] > 0
    assert result["same"] is True
