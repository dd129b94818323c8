"""Run one job and store its result as Parquet.

    python -m surveyspark surveyspark.plans.reports:state_health_ranking_job DATA_DIR OUT_DIR

``DATA_DIR`` holds the input tables as ``<name>.parquet``; the job's result
is written to ``OUT_DIR`` (overwritten). On a cluster, submit the same
command with ``spark-submit`` and ship the package with ``--py-files``.
"""

from __future__ import annotations

import importlib
import logging
import sys

from surveyspark.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__)
        return 2
    target, data_dir, out_dir = argv
    module_name, _, func_name = target.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)
    logging.basicConfig(level=logging.INFO, format="%(message)s")  # jobs log their row counts
    spark = build_session()
    job(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
