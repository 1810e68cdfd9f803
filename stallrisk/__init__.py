"""stallrisk: clean street-trader registries, label their records by risk, train and
serve the logistic risk model, all as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions (text normalisation, parsing, ranking helpers)
* ``sources``    table readers, raw CSV uploads, model bundles and sinks
* ``operators``  DataFrame -> DataFrame operators (registry, preparation, features,
                 sampling, training, metrics, scoring, browsing, roll-ups)
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of scoring and registry upkeep
"""

__version__ = "0.1.0"
