"""The catalogue of trained models.

Every training run saves its models in a folder of its own, under ids that no other run gets.
One more table says which models are in use: after a promotion it holds the models that were
saved before and the new one, so that the replaced model can still be loaded by its id.
"""

from __future__ import annotations

from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bundles import MODEL_COLUMNS, IncompleteBundleError, validate_model_bundles
from .sinks import publish, published, read_or_none

#: Ids are claimed in blocks, so that a run with a model for each municipality needs one claim.
ID_BLOCK = 10_000
_CODES = "array<struct<feature: string, value: string, code: int>>"
_claiming = Lock()


def claim_ids(spark: SparkSession, home: str, count: int = 1, above: int = 0) -> list[int]:
    """``count`` new model ids greater than ``above``, for this run alone.

    A claim is a file that is only written if it does not exist yet. The store decides which
    of two runs at the same moment gets it, and the other one takes the next.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(f"{home}/claims")
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    ids: list[int] = []
    with _claiming:  # a local disk checks and writes in two steps
        taken = [int(name) for f in store.listStatus(folder) if (name := f.getPath().getName()).isdigit()]
        block = max([above // ID_BLOCK, *taken])
        while len(ids) < count:
            block += 1
            try:
                mine = store.createNewFile(path(f"{home}/claims/{block}"))
            except Py4JJavaError as error:
                if "AlreadyExists" not in error.java_exception.getClass().getName():
                    raise
                mine = False
            if mine:
                ids.extend(range(block * ID_BLOCK, (block + 1) * ID_BLOCK))
    return ids[:count]


def run_path(home: str, model_id: int) -> str:
    """The folder of the run whose first model is ``model_id``."""
    return f"{home}/runs/{model_id}"


def save_models(models: DataFrame, codes: DataFrame, path: str) -> None:
    """Write the bundles of one run. If any lacks a part that scoring needs, none is written.
    Dictionaries come first, so that a model is complete once it can be seen."""
    wrong = validate_model_bundles(models, codes).where("NOT usable").first()
    if wrong:
        raise IncompleteBundleError(f"refusing to save incomplete model {wrong.model_id}: {', '.join(wrong.problems)}")
    codes.write.parquet(f"{path}/category_codes")
    models.coalesce(1).write.parquet(f"{path}/risk_models")


def put_in_use(models: DataFrame, codes: DataFrame, home: str) -> None:
    """Make these bundles, in one step, the ones that requests are scored with: those that name no
    model get the latest one whose status is ``active``."""
    entries = codes.groupBy("model_id").agg(F.collect_list(F.struct("feature", "value", "code")).alias("codes"))
    publish(models.select(*MODEL_COLUMNS).join(entries, "model_id", "left").coalesce(1), f"{home}/in_use")


def catalogue_tables(spark: SparkSession, home: str, models: DataFrame, codes: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """All models and dictionaries: those in use (at first the given ones) and those of all runs."""
    models, codes = models.select(*MODEL_COLUMNS), codes.select("model_id", "feature", "value", "code")
    used = published(spark, f"{home}/in_use")
    if used is not None:
        entries = used.select("model_id", F.inline(F.col("codes").cast(_CODES)))
        models, codes = used.select(*MODEL_COLUMNS), entries.select(codes.columns)
    saved = read_or_none(spark, f"{home}/runs/*/risk_models")
    if saved is None:
        return models, codes
    words = spark.read.schema(codes.schema).parquet(f"{home}/runs/*/category_codes")
    new = saved.select(*MODEL_COLUMNS).join(models, "model_id", "left_anti")
    return models.unionByName(new), codes.unionByName(words.join(codes, "model_id", "left_anti"))
