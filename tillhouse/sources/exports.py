"""Export CSV files to a path that is stable across runs, so that downstream tools can read from it."""

import re

from pyspark.sql import DataFrame

from tillhouse.sources.folders import Folder, ScratchFolder

# These options let strings round-trip through CSV losslessly.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "pathGlobFilter": "part-*.csv",
}

# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
_RECORDS_PER_FILE = 500_000

_EXPORTED_FILE = re.compile(r"part-\d{6}\.csv")


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Write `df` to files numbered from `part-000000.csv`, each with a header, overwriting files of the same name.

    Spark's overwrite mode would delete the entire folder, including unrelated files, before computing the rows.
    Here the previous export remains until the new one is fully staged, and its leftover files become header-only.
    """
    target = Folder(df.sparkSession, path)
    staging = ScratchFolder(df.sparkSession, path, "export", hidden=True)
    try:
        df.write.mode("append").options(
            **CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
        ).csv(staging.uri)
        files = [name for name in staging.entries() if name.endswith(".csv")]
        header = ",".join(f'"{name}"' for name in df.columns) + "\n"
        for index in range(
            len(files), len(list(filter(_EXPORTED_FILE.fullmatch, target.entries())))
        ):
            files.append(f"header-{index}.csv")
            staging.create_text(files[-1], header)
        for index, name in enumerate(files):
            staging.publish(name, target, f"part-{index:06}.csv")
    finally:
        staging.remove()
