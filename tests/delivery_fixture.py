"""A small delivery of invented sample files covering the validation rules."""

from __future__ import annotations

import datetime as dt

from exprspark.sources.tables import FILE_INDEX, FILE_LINES, SAMPLE_SHEET

T = "\t"
HEAD = ["# preamble", T.join(["gene_id", "gene_name", "tpm_unstranded"]), "skip1\t\t", "skip2\t\t", "skip3\t\t", "skip4\t\t"]
GENES = [("G1.1", "alpha", "1.5"), ("G2.7", "beta", "0.0"), ("G3.2", "gamma", "20.25")]


def _rows(genes, header=("gene_id", "gene_name", "tpm_unstranded")):
    out = [HEAD[0], T.join(header)] + HEAD[2:]
    for g in genes:
        d = dict(zip(("gene_id", "gene_name", "tpm_unstranded"), g))
        out.append(T.join(d[h] for h in header))
    return out


def files():
    """(folder, file_name, lines) of the invented delivery."""
    other = [(g, n, str(float(v) + 1)) for g, n, v in GENES]
    s02 = [x + "\r" for x in _rows(GENES, ("tpm_unstranded", "gene_id", "gene_name"))]
    return [
        ("s01", "a.tsv", _rows(GENES)),
        ("s02", "a.tsv", s02),
        ("s03", "a.tsv", _rows([GENES[1], GENES[0], GENES[2]])),
        ("s04", "a.tsv", _rows(GENES[:2])),
        ("s05", "a.tsv", [HEAD[0], "gene_id\ttpm_unstranded"] + HEAD[2:] + [f"{g}\t{v}" for g, _, v in GENES]),
        ("s06", "a.tsv", [HEAD[0], "gene_id\tgene_name"] + HEAD[2:] + [f"{g}\t{n}" for g, n, _ in GENES]),
        ("s07", "a.tsv", _rows(GENES)),
        ("s07", "b.tsv", _rows(other)),
        ("s08", "a.tsv", []),
        ("s09", "notes.txt", ["free text"]),
        ("s10", "a.tsv", _rows(GENES)[:-1] + [T.join(GENES[2]) + "\textra"]),
        ("s11", "a.tsv", _rows([GENES[0], GENES[0], GENES[1], GENES[2]])),
        ("z/s 12+x", "a.tsv", _rows(GENES)),
    ]


def tables(spark):
    base = dt.datetime(2026, 1, 5)
    fs = files()
    index = [(f, n, sum(len(x) + 1 for x in ls), base + dt.timedelta(days=i)) for i, (f, n, ls) in enumerate(fs)]
    lines = [(f, n, i, x) for f, n, ls in fs for i, x in enumerate(ls)]
    lines.append(lines[3])  # one physical line delivered twice
    sheet = [
        ("s01", "a.tsv", "c1", "P", "Tumor", "Primary", "Marrow", "Frozen", "AML"),
        ("s02", "a.tsv", "c2", "P", "Tumor", "Recurrence", "Blood, whole", "Fresh", "ALL"),
        ("s03", "a.tsv", "c3", "P", "Normal", None, "Blood", "Frozen", "Normal"),
        ("s04", "a.tsv", "c4", "P", "Tumor", "Primary", "Marrow", "Frozen", "aml"),
        ("s08", "a.tsv", "c8", "P", "Tumor", "Primary", "Marrow", "Frozen", "AML"),
        ("s08", "a.tsv", "c8", "P", "Tumor", "Primary", "Marrow", "Frozen", "AML"),
    ]
    return (spark.createDataFrame(index, FILE_INDEX), spark.createDataFrame(lines, FILE_LINES),
            spark.createDataFrame(sheet, SAMPLE_SHEET))
