"""Label dictionary, sheet attribute names and the metadata-keyword filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class ids of the cancer labels; matching is exact (case and spaces count).
CLASS_IDS = {"AML": 0, "ALL": 1, "Normal": 2}

# Attribute rows of an annotated chunk, in their row order.
ATTRIBUTE_ROWS = ["Tissue Type", "Tumor Descriptor", "Specimen Type", "Preservation Method", "Cancer"]

# Sheet columns holding those attributes, in the same order.
ATTRIBUTE_COLUMNS = ["tissue_type", "tumor_descriptor", "specimen_type", "preservation_method", "cancer"]

# Lower-case keywords that mark a chunk header cell as a metadata name, not a sample.
METADATA_KEYWORDS = ["gene_id", "tissue type", "tumor descriptor", "specimen type",
                     "preservation method", "cancer"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _class_map() -> Column:
    pairs = []
    for name, cid in CLASS_IDS.items():
        pairs += [F.lit(name), F.lit(cid)]
    return F.create_map(*pairs)


def class_id(c: str | Column) -> Column:
    """Exact dictionary lookup; any other label (or NULL) gives NULL."""
    return F.try_element_at(_class_map(), _col(c)).cast("int")


def trimmed_class_id(c: str | Column) -> Column:
    """The class id a label would get after trimming spaces and ignoring case."""
    lowered = F.create_map(*[x for name, cid in CLASS_IDS.items()
                             for x in (F.lit(name.lower()), F.lit(cid))])
    return F.try_element_at(lowered, F.lower(F.trim(_col(c)))).cast("int")


def first_keyword(c: str | Column) -> Column:
    """The first metadata keyword contained in the lower-cased text, else NULL."""
    low = F.lower(_col(c))
    out = F.lit(None).cast("string")
    for kw in reversed(METADATA_KEYWORDS):
        out = F.when(low.contains(kw), F.lit(kw)).otherwise(out)
    return out
