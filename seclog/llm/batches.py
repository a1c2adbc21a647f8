"""How many texts a Python worker gets at once."""

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 1_000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few_texts(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size for rows that hold whole texts.

    Spark's default of 10,000 rows suits numbers; that many documents take
    hundreds of megabytes in the executor and again in its Python worker.
    Spark reads the setting when a query starts, so it stays lowered.
    """
    now = int(spark.conf.get(_SETTING))
    if now <= 0 or now > TEXTS_PER_BATCH:
        spark.conf.set(_SETTING, str(TEXTS_PER_BATCH))
