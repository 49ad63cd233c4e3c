"""Run one job by name and write its result as Parquet.

    python -m encore <job> <catalog root> <output folder> [<state folder>]

``<job>`` is the name of a function ``<job>_job`` in ``encore.plans.jobs`` or
``encore.streaming.jobs`` (for example ``catalog_rollup`` or
``incremental_clean_artists``). The output folder is replaced.
Jobs that consume feeds or keep a history carry on from the state folder, if one is given.
"""

from __future__ import annotations

import sys

from encore.plans import jobs as plan_jobs
from encore.session import build_session
from encore.streaming import jobs as stream_jobs


def find_job(name: str):
    for module in (plan_jobs, stream_jobs):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str]) -> int:
    if len(argv) not in (3, 4):
        print(__doc__)
        return 2
    name, root, output, *state = argv
    job = find_job(name)
    spark = build_session(app_name=f"encore-{name}")
    job(spark, root, **({"state": state[0]} if state else {})).write.mode("overwrite").parquet(output)
    print(f"{name}: wrote {spark.read.parquet(output).count()} rows to {output}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
