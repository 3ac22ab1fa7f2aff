"""Reader for topic dumps: folders of text files with one message per line."""

from pyspark.sql import DataFrame

from shoptally.session import allow_duplicate_json_keys
from shoptally.storage import Folder


def read_json_lines(folder: Folder) -> DataFrame:
    """Read each line as a raw `msg_value`, so that dumps go through the same parser as live messages."""
    allow_duplicate_json_keys(folder.spark)
    lines_df = folder.spark.read.text(folder.path, recursiveFileLookup=True)
    return lines_df.withColumnRenamed("value", "msg_value")
