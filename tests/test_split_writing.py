"""Splits are written without buffering rows in execution memory."""

from pyspark.sql.functions import col, expr, lit

from shelfcast.operators.panel import ORIGIN, SKU, TARGET
from shelfcast.operators.splits import with_split
from shelfcast.settings import DEFAULTS
from shelfcast.sources.folders import Folder
from shelfcast.sources.split_store import SplitStore


def test_split_write_uses_no_execution_memory_and_preserves_session_config(spark, out):
    columns = {
        SKU: lit("A"),
        ORIGIN: expr("date'2011-01-01' + int(id * 7 % 360)"),
        TARGET: col("id"),
    }
    df = with_split(spark.range(720).withColumns(columns), DEFAULTS.splits, 7)
    jvm_context = spark.sparkContext._jsc.sc()
    original_conf = spark.conf.getAll
    job_id = jvm_context.dagScheduler().numTotalJobs()
    store = SplitStore.write(Folder(spark, str(out)), df, ["id"], {})

    jvm_context.listenerBus().waitUntilEmpty()
    (stage_id,) = spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    assert (
        jvm_context.statusStore().lastStageAttempt(stage_id).peakExecutionMemory() == 0
    )
    assert sorted(store.load("train", "validation", "test").collect()) == sorted(
        df.collect()
    )
    assert spark.conf.getAll == original_conf
