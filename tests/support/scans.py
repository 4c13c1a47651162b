"""Measure how much data jobs read and transfer, using Spark task metrics."""


def get_stage_metrics(spark, job):
    """Run the job and return the metrics for each of its stages."""
    scala_sc = spark.sparkContext._jsc.sc()
    first_stage_id = scala_sc.dagScheduler().nextStageId()
    job()
    scala_sc.listenerBus().waitUntilEmpty()
    planned_stage_ids = range(first_stage_id, scala_sc.dagScheduler().nextStageId())
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, planned_stage_ids
    )
    return [scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def rows_read(spark, job):
    """Return the number of rows the job's tasks read from files."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, job))


def bytes_collected(spark, job):
    """Return the number of bytes the job's tasks send to the driver."""
    return sum(stage.resultSize() for stage in get_stage_metrics(spark, job))
