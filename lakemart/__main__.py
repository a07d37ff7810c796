"""Run one job: ``python -m lakemart <job> <source folder> [<output folder>]``.

The result is written as Parquet to the output folder (which must not exist
yet), or its first rows are shown when no folder is given.
``python -m lakemart --list`` names the jobs.
"""

from __future__ import annotations

import sys

from lakemart.jobs import JOBS
from lakemart.session import get_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) < 2 or argv[0] not in JOBS:
        print(f"usage: python -m lakemart <job> <source folder> [<output folder>]; jobs: "
              f"{', '.join(sorted(JOBS))}", file=sys.stderr)
        return 2
    spark = get_session(app=f"lakemart-{argv[0]}")
    result = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
