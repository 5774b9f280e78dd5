"""DuckDB SQL equivalents of the queries in ``griya.queries.files``."""

from griya.queries.inputs_sql import (
    ADVERT_COLUMNS,
    NUMBERS,
    PARSE_NUMERIC_TEXT,
    render_per_column,
)

_STANDARD = (*(name.strip() for name in ADVERT_COLUMNS.split(",")), "wilayah_scraping")
_COLUMNS = (*_STANDARD, "kondisi_properti")

# Tokenizes each file body into fields terminated by a comma or newline, then groups the fields into records.
CSV_RECORDS = rf"""
tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(body, '^\x{{FEFF}}', '') || chr(10),
                                             '(?:"(?:[^"]|"")*"|[^,"\n]*?)(?:,|\r?\n)') AS found
          FROM listing_files)),
cells AS (
    SELECT file_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           if(written LIKE '"%', replace(written[2:-2], '""', '"'), written) AS cell,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens),
lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           list(cell ORDER BY token_no) AS cells
    FROM cells GROUP BY file_id, line_no HAVING count(*) > 1 OR max(written) <> ''),
headers AS (SELECT file_id, cells AS header FROM lines WHERE record_no = 0),
records AS (
    SELECT file_id, record_no, {render_per_column("given[list_position(header, '@')] AS @", _COLUMNS)}
    FROM (SELECT *, list_transform(cells, lambda c:
              if(c IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, c)) AS given
          FROM lines) JOIN headers USING (file_id)
    WHERE record_no > 0 AND len(cells) <= len(header))"""

LATEST_SNAPSHOT = "(SELECT max(source_name) FROM listing_files WHERE starts_with(source_name, 'portal_raw_'))"

SCAN_LISTINGS_CSV = f"WITH {CSV_RECORDS} SELECT * FROM records"

SCAN_LATEST_SNAPSHOT = f"""WITH {CSV_RECORDS}
SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS row_no, source_name, {", ".join(_COLUMNS)}
FROM records JOIN listing_files USING (file_id) WHERE source_name = {LATEST_SNAPSHOT}"""

CHECK_TABLE_CONTRACT = f"""WITH {CSV_RECORDS}
SELECT file_id, source_name,
       coalesce(array_to_string(list_sort(list_filter([{render_per_column("'@'", _STANDARD[:-1])}],
           lambda name: NOT list_contains(coalesce(header, []), name))), ','), '') AS missing_columns,
       coalesce(header = [{render_per_column("'@'", _STANDARD)}], false) AS resumable,
       count(*) FILTER (record_no > 0) AS n_records,
       count(*) FILTER (len(cells) > len(header)) AS overlong_records
FROM listing_files LEFT JOIN headers USING (file_id) LEFT JOIN lines USING (file_id)
GROUP BY file_id, source_name, header"""

INGEST_LISTING_FILES = f"""WITH {CSV_RECORDS},
parsed AS (SELECT * REPLACE ({render_per_column(PARSE_NUMERIC_TEXT, NUMBERS)}) FROM records),
typed AS (SELECT * REPLACE ({render_per_column("if(isfinite(@), @, NULL) AS @", NUMBERS)}) FROM parsed)
SELECT file_id, record_no, if(source_name = 'broker', 'broker', 'portal') AS feed,
       TRY_CAST(regexp_extract(source_name, '^portal_raw_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
           AS snapshot_date,
       ['none', 'gzip', 'bzip2'][(file_id % 3 + 3) % 3 + 1] AS compression, {", ".join(_COLUMNS)}
FROM typed JOIN listing_files USING (file_id)
WHERE source_name = 'broker' OR starts_with(source_name, 'portal_raw_')"""
