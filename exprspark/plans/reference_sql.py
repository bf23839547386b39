"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent statement of a job's result over the cohort
tables registered as views under their own names (``file_index``,
``file_lines``, ``sample_sheet``, ``chunk_lines``, ``model_pca``,
``model_components``).  The tests run them in DuckDB and compare with the Spark
jobs, so the two engines check each other.
"""

# Sample files, deduplicated lines, headers and gene rows of a delivery.
_DELIVERY = r"""
files AS (
  SELECT folder, file_name, folder || '/' || file_name AS path,
         string_split(folder, '/')[-1] AS sample_id,
         len(string_split(folder, '/'))::INTEGER AS depth, size_bytes, modified_at
  FROM file_index WHERE ends_with(file_name, '.tsv')
),
lines AS (
  SELECT DISTINCT f.path, f.sample_id, l.line_no, regexp_replace(l.line, '\r$', '') AS text
  FROM file_lines l JOIN files f ON l.folder = f.folder AND l.file_name = f.file_name
),
heads AS (
  SELECT f.path, f.sample_id, h.header
  FROM files f LEFT JOIN (SELECT path, string_split(text, chr(9)) AS header FROM lines WHERE line_no = 1) h
    ON f.path = h.path
),
grows AS (
  SELECT l.path, l.sample_id, l.line_no, string_split(l.text, chr(9)) AS fields, h.header
  FROM lines l LEFT JOIN heads h ON l.path = h.path
  WHERE l.line_no NOT IN (0, 1, 2, 3, 4, 5) AND l.text <> ''
),
parsed AS (
  SELECT path, sample_id, line_no,
         fields[list_position(header, 'gene_id')] AS gene_id,
         fields[list_position(header, 'tpm_unstranded')] AS tpm,
         len(fields)::INTEGER AS n_fields, len(header)::INTEGER AS header_fields
  FROM grows
),
stats AS (
  SELECT path, count(*) AS n_rows, max(CASE WHEN n_fields <> header_fields THEN 1 ELSE 0 END) AS mal
  FROM parsed GROUP BY path
),
dups AS (
  SELECT DISTINCT path FROM (
    SELECT path, gene_id FROM parsed WHERE gene_id IS NOT NULL GROUP BY path, gene_id HAVING count(*) > 1)
),
facts AS (
  SELECT h.path, h.sample_id, h.header, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.mal, 0) AS mal,
         d.path IS NOT NULL AS dup
  FROM heads h LEFT JOIN stats s ON h.path = s.path LEFT JOIN dups d ON h.path = d.path
),
base AS (
  SELECT path, sample_id,
    CASE WHEN header IS NULL OR n_rows = 0 THEN 'no_data'
         WHEN NOT list_contains(header, 'gene_id') OR NOT list_contains(header, 'tpm_unstranded') THEN 'missing_columns'
         WHEN mal = 1 THEN 'malformed' WHEN dup THEN 'duplicate_gene' END AS reason_default,
    CASE WHEN header IS NULL OR n_rows = 0 THEN 'no_data'
         WHEN NOT list_contains(header, 'gene_id') OR NOT list_contains(header, 'tpm_unstranded')
              OR NOT list_contains(header, 'gene_name') THEN 'missing_columns'
         WHEN mal = 1 THEN 'malformed' WHEN dup THEN 'duplicate_gene' END AS reason_strict
  FROM facts
),
positioned AS (
  SELECT path, sample_id, gene_id, (row_number() OVER (PARTITION BY path ORDER BY line_no) - 1)::INTEGER AS pos
  FROM parsed
),
axis_default AS (
  SELECT p.pos AS gene_pos, p.gene_id, p.path AS source_path FROM positioned p
  WHERE p.path = (SELECT min(path) FROM base WHERE reason_default IS NULL)
),
axis_strict AS (
  SELECT p.pos AS gene_pos, p.gene_id, p.path AS source_path FROM positioned p
  WHERE p.path = (SELECT min(path) FROM base WHERE reason_strict IS NULL)
),
order_check AS (
  SELECT f.path, f.sample_id, count(*) AS n_rows,
         sum(CASE WHEN p.gene_id = a.gene_id THEN 1 ELSE 0 END) AS n_matching,
         (SELECT count(*) FROM axis_strict) AS axis_len,
         min(CASE WHEN p.gene_id = a.gene_id THEN NULL ELSE p.pos END) AS min_bad
  FROM facts f JOIN positioned p ON f.path = p.path LEFT JOIN axis_strict a ON p.pos = a.gene_pos
  WHERE f.header IS NOT NULL AND list_contains(f.header, 'gene_id') AND f.n_rows > 0
  GROUP BY f.path, f.sample_id
),
judged AS (
  SELECT b.path, b.sample_id, b.reason_default,
         coalesce(b.reason_strict, CASE WHEN o.n_rows = o.n_matching AND o.n_rows = o.axis_len THEN NULL
                                        ELSE 'gene_order' END) AS reason_strict
  FROM base b LEFT JOIN order_check o ON b.path = o.path
),
winners AS (
  SELECT sample_id, max(path) AS path FROM judged WHERE reason_default IS NULL GROUP BY sample_id
),
sheet AS (
  SELECT DISTINCT file_id AS sample_id, tissue_type, tumor_descriptor, specimen_type, preservation_method, cancer
  FROM sample_sheet
),
ranked AS (
  SELECT sample_id, path, row_number() OVER (ORDER BY sample_id) AS rank FROM winners
),
gene_cells AS (
  SELECT r.sample_id, a.gene_pos, a.gene_id, p.tpm AS value
  FROM ranked r JOIN parsed p ON r.path = p.path JOIN axis_default a ON p.gene_id = a.gene_id
)
"""

SAMPLE_FILE_CATALOG_SQL = "WITH" + _DELIVERY + r"""
SELECT path, sample_id, depth, size_bytes, modified_at,
       count(*) OVER (PARTITION BY sample_id) AS files_in_sample
FROM files
"""

FIRST_FILE_PER_SAMPLE_SQL = "WITH" + _DELIVERY + r"""
SELECT sample_id, min(path) AS path, count(*) AS n_files FROM files GROUP BY sample_id
"""

FIRST_SAMPLE_FOLDERS_SQL = "WITH" + _DELIVERY + r"""
SELECT sample_id, rank FROM (
  SELECT sample_id, row_number() OVER (ORDER BY sample_id)::INTEGER AS rank
  FROM (SELECT DISTINCT sample_id FROM files)) WHERE rank <= 100
"""

PARSED_GENE_ROWS_SQL = "WITH" + _DELIVERY + "SELECT * FROM parsed"

REQUIRED_COLUMNS_SQL = "WITH" + _DELIVERY + r"""
SELECT path, sample_id,
       list_filter(['gene_id', 'gene_name', 'tpm_unstranded'], lambda x: NOT list_contains(coalesce(header, []), x)) AS missing,
       list_contains(coalesce(header, []), 'gene_id') AND list_contains(coalesce(header, []), 'tpm_unstranded') AS has_measure,
       len(list_filter(['gene_id', 'gene_name', 'tpm_unstranded'], lambda x: NOT list_contains(coalesce(header, []), x))) = 0 AS strict_ok
FROM heads
"""

FILE_REJECTS_SQL = "WITH" + _DELIVERY + r"""
SELECT false AS strict, path, sample_id, reason_default AS reason FROM judged WHERE reason_default IS NOT NULL
UNION ALL
SELECT true AS strict, path, sample_id, reason_strict AS reason FROM judged WHERE reason_strict IS NOT NULL
"""

GENE_AXES_SQL = "WITH" + _DELIVERY + r"""
SELECT false AS strict, gene_pos, gene_id, source_path FROM axis_default
UNION ALL
SELECT true AS strict, gene_pos, gene_id, source_path FROM axis_strict
"""

GENE_ORDER_SQL = "WITH" + _DELIVERY + r"""
SELECT path, sample_id, n_rows, n_matching, axis_len,
       n_rows = n_matching AND n_rows = axis_len AS same_order,
       CASE WHEN n_rows = n_matching AND n_rows = axis_len THEN NULL
            ELSE least(min_bad, CASE WHEN n_rows < axis_len THEN n_rows END) END::INTEGER AS first_mismatch
FROM order_check
"""

ACCEPTED_FILE_DEDUPE_SQL = "WITH" + _DELIVERY + r"""
SELECT path, sample_id, path = max(path) OVER (PARTITION BY sample_id) AS kept,
       count(*) OVER (PARTITION BY sample_id) AS n_accepted
FROM judged WHERE reason_default IS NULL
"""

CLEAN_SHEET_SQL = r"""
SELECT DISTINCT file_id AS sample_id, tissue_type, tumor_descriptor, specimen_type, preservation_method, cancer
FROM sample_sheet
"""

SHEET_DUPLICATES_SQL = r"""
SELECT file_id, count(*) AS n_rows,
       count(DISTINCT (file_id, file_name, case_id, project_id, tissue_type, tumor_descriptor, specimen_type,
                       preservation_method, cancer)) AS n_distinct,
       count(DISTINCT (file_id, file_name, case_id, project_id, tissue_type, tumor_descriptor, specimen_type,
                       preservation_method, cancer)) > 1 AS conflicting
FROM sample_sheet GROUP BY file_id HAVING count(*) >= 2
"""

LABEL_AUDIT_SQL = r"""
SELECT cancer, count(*) AS n_samples,
       CASE cancer WHEN 'AML' THEN 0 WHEN 'ALL' THEN 1 WHEN 'Normal' THEN 2 END AS class_id,
       CASE lower(trim(cancer)) WHEN 'aml' THEN 0 WHEN 'all' THEN 1 WHEN 'normal' THEN 2 END AS trimmed_match
FROM (SELECT DISTINCT file_id, tissue_type, tumor_descriptor, specimen_type, preservation_method, cancer
      FROM sample_sheet)
GROUP BY cancer
"""

UNLISTED_FOLDERS_SQL = "WITH" + _DELIVERY + r"""
SELECT sample_id, count(*) AS n_files, min(modified_at) AS first_seen FROM files
WHERE sample_id NOT IN (SELECT file_id FROM sample_sheet) GROUP BY sample_id
"""

SAMPLE_METADATA_SQL = "WITH" + _DELIVERY + r"""
SELECT w.sample_id, s.sample_id IS NOT NULL AS in_sheet, s.tissue_type, s.tumor_descriptor, s.specimen_type,
       s.preservation_method, s.cancer
FROM winners w LEFT JOIN sheet s ON w.sample_id = s.sample_id
"""

SHEET_SAMPLES_WITHOUT_DATA_SQL = "WITH" + _DELIVERY + r"""
SELECT s.sample_id,
       CASE WHEN count(j.path) = 0 THEN 'no_file'
            WHEN bool_and(j.reason_default = 'no_data') THEN 'no_data' ELSE 'rejected' END AS cause,
       count(j.path) AS n_files, any_value(s.cancer) AS cancer
FROM sheet s LEFT JOIN judged j ON s.sample_id = j.sample_id
WHERE s.sample_id NOT IN (SELECT sample_id FROM winners)
GROUP BY s.sample_id
"""

CHUNK_NUMBERS_SQL = "WITH" + _DELIVERY + r"""
SELECT sample_id, rank, (floor((rank - 1) / 500) + 1)::INTEGER AS chunk_id FROM ranked
"""

CHUNK_TOTALS_SQL = "WITH" + _DELIVERY + r"""
SELECT (floor((r.rank - 1) / 500) + 1)::INTEGER AS chunk_id, count(*) AS n_samples,
       sum(a.n)::BIGINT AS n_accepted_files, min(r.sample_id) AS first_sample, max(r.sample_id) AS last_sample
FROM ranked r JOIN (SELECT sample_id, count(*) AS n FROM judged WHERE reason_default IS NULL GROUP BY 1) a
  ON r.sample_id = a.sample_id
GROUP BY 1
"""

# Decimal literal rule of the numeric cleaning, for reuse below.
_NUMBER = r"""CASE WHEN regexp_matches(regexp_replace(v, '^[ \t]+|[ \t]+$', '', 'g'),
                                       '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   AND abs(TRY_CAST(regexp_replace(v, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) <= 3.4028234663852886e38
              THEN TRY_CAST(regexp_replace(v, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END"""

SAMPLE_QC_SQL = "WITH" + _DELIVERY + r""",
nums AS (SELECT sample_id, """ + _NUMBER.replace("v", "value") + r""" AS number FROM gene_cells)
SELECT r.sample_id, s.cancer, count(n.sample_id) AS n_genes,
       (SELECT count(*) FROM axis_default) - count(n.sample_id) AS n_missing_genes,
       count(n.sample_id) - count(n.number) AS n_unusable,
       count(CASE WHEN n.number = 0 THEN 1 END) AS n_zero, coalesce(sum(n.number), 0)::DOUBLE AS total_tpm
FROM ranked r LEFT JOIN nums n ON r.sample_id = n.sample_id LEFT JOIN sheet s ON r.sample_id = s.sample_id
GROUP BY r.sample_id, s.cancer
"""

GENE_COMPLETENESS_SQL = "WITH" + _DELIVERY + r""",
nums AS (SELECT gene_pos, """ + _NUMBER.replace("v", "value") + r""" AS number FROM gene_cells),
per AS (SELECT gene_pos, count(number) AS n_numeric, count(*) - count(number) AS n_unusable FROM nums GROUP BY 1)
SELECT a.gene_pos, a.gene_id, coalesce(p.n_numeric, 0) AS n_numeric, coalesce(p.n_unusable, 0) AS n_unusable,
       (SELECT count(*) FROM ranked) - coalesce(p.n_numeric, 0) - coalesce(p.n_unusable, 0) AS n_missing,
       coalesce(p.n_numeric, 0) = (SELECT count(*) FROM ranked) AS complete
FROM axis_default a LEFT JOIN per p ON a.gene_pos = p.gene_pos
"""

STICK_WEIGHTS_SQL = r"""
WITH s AS (SELECT k, a / (a + b) AS beta FROM model_components),
c AS (SELECT k, beta,
        exp(sum(ln(1 - beta)) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS upto,
        coalesce(exp(sum(ln(1 - beta)) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 1.0) AS before,
        k = max(k) OVER () AS last FROM s)
SELECT k, beta, beta * upto / sum(beta * upto) OVER () AS weight_inclusive,
       CASE WHEN last THEN before ELSE beta * before END AS weight_standard
FROM c
"""

# Cells of annotated chunks: a comma is put before the line so every cell follows one.
_CHUNKS = r"""
cl AS (
  SELECT file_name AS chunk_file, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS cells
  FROM chunk_lines WHERE starts_with(file_name, 'chunk_') AND ends_with(file_name, '.csv')
),
hdr AS (
  SELECT chunk_file, unnest(generate_series(1, len(cells) - 1)) AS position, unnest(cells[2:]) AS sample_id
  FROM cl WHERE line_no = 0
),
scan AS (
  SELECT c.chunk_file, (c.line_no - 1)::INTEGER AS row_pos, c.cells[1] AS row_key, h.sample_id,
         CASE WHEN c.cells[h.position + 1] IN ('', 'NA', 'NaN', 'n/a', 'NULL', 'null') THEN NULL
              ELSE c.cells[h.position + 1] END AS value
  FROM cl c JOIN hdr h ON c.chunk_file = h.chunk_file WHERE c.line_no > 0
),
catalog AS (
  SELECT chunk_file, position::INTEGER AS position, sample_id FROM hdr
  WHERE NOT (contains(lower(sample_id), 'gene_id') OR contains(lower(sample_id), 'tissue type')
          OR contains(lower(sample_id), 'tumor descriptor') OR contains(lower(sample_id), 'specimen type')
          OR contains(lower(sample_id), 'preservation method') OR contains(lower(sample_id), 'cancer'))
),
labels AS (
  SELECT i.sample_id, c.cancer FROM (SELECT DISTINCT sample_id FROM catalog) i
  LEFT JOIN (SELECT sample_id, arg_max(value, chunk_file) AS cancer FROM scan WHERE row_key = 'Cancer'
             GROUP BY sample_id) c ON i.sample_id = c.sample_id
)
"""

CHUNK_CELLS_SQL = "WITH" + _CHUNKS + "SELECT * FROM scan"

CHUNK_CATALOG_SQL = "WITH" + _CHUNKS + "SELECT * FROM catalog"

CHUNK_KEYWORD_HITS_SQL = "WITH" + _CHUNKS + r"""
SELECT chunk_file, sample_id,
  CASE WHEN contains(lower(sample_id), 'gene_id') THEN 'gene_id'
       WHEN contains(lower(sample_id), 'tissue type') THEN 'tissue type'
       WHEN contains(lower(sample_id), 'tumor descriptor') THEN 'tumor descriptor'
       WHEN contains(lower(sample_id), 'specimen type') THEN 'specimen type'
       WHEN contains(lower(sample_id), 'preservation method') THEN 'preservation method'
       WHEN contains(lower(sample_id), 'cancer') THEN 'cancer' END AS keyword
FROM hdr WHERE keyword IS NOT NULL
"""

CHUNK_LABELS_SQL = "WITH" + _CHUNKS + "SELECT * FROM labels"

CHUNK_FILE_COUNTS_SQL = "WITH" + _CHUNKS + r"""
SELECT h.chunk_file, (len(h.cells) - 1)::BIGINT AS n_header_ids,
       (SELECT count(*) FROM catalog k WHERE k.chunk_file = h.chunk_file) AS n_samples,
       count(b.line_no) AS n_rows,
       count(CASE WHEN b.cells[1] NOT IN ('Tissue Type', 'Tumor Descriptor', 'Specimen Type',
                                          'Preservation Method', 'Cancer') THEN 1 END) AS n_gene_rows,
       coalesce(bool_or(b.cells[1] = 'Cancer'), false) AS has_cancer_row
FROM cl h LEFT JOIN cl b ON h.chunk_file = b.chunk_file AND b.line_no > 0
WHERE h.line_no = 0 GROUP BY h.chunk_file, h.cells
"""

CHUNK_CLASS_LABELS_SQL = "WITH" + _CHUNKS + r"""
SELECT sample_id, cancer, CASE cancer WHEN 'AML' THEN 0 WHEN 'ALL' THEN 1 WHEN 'Normal' THEN 2 END AS class_id
FROM labels WHERE cancer IN ('AML', 'ALL', 'Normal')
"""

CHUNK_NUMBERS_SQL_CELLS = "WITH" + _CHUNKS + r"""
SELECT chunk_file, sample_id, row_key, value, """ + _NUMBER.replace("v", "value") + r""" AS number,
       (""" + _NUMBER.replace("v", "value") + r""")::FLOAT AS feature
FROM scan WHERE row_key NOT IN ('Tissue Type', 'Tumor Descriptor', 'Specimen Type', 'Preservation Method', 'Cancer')
"""
