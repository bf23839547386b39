"""Column functions shared by the operators.  All are built-in Spark expressions."""

from exprspark.functions.csv import csv_cell, csv_line, split_csv_line
from exprspark.functions.labels import (
    ATTRIBUTE_COLUMNS,
    ATTRIBUTE_ROWS,
    CLASS_IDS,
    METADATA_KEYWORDS,
    class_id,
    first_keyword,
    trimmed_class_id,
)
from exprspark.functions.numeric import parse_number, to_feature
from exprspark.functions.paths import folder_depth, is_sample_file, sample_id_of, sample_path

__all__ = [
    "ATTRIBUTE_COLUMNS", "ATTRIBUTE_ROWS", "CLASS_IDS", "METADATA_KEYWORDS",
    "class_id", "csv_cell", "csv_line", "first_keyword", "folder_depth", "is_sample_file",
    "parse_number", "sample_id_of", "sample_path", "split_csv_line", "to_feature",
    "trimmed_class_id",
]
