-- Every attempts row with what its output says. A volume is null unless its leaf is numeric.
WITH texts AS (
  SELECT *, json_valid(output) AS valid,
    ['recordsCommitted', 'recordsEmitted', 'bytesCommitted', 'bytesEmitted'] AS leaf_names,
    json_extract(if(valid, output, NULL), '$.sync.standardSyncOutput.totalStats') AS totals
  FROM attempts
), leaves AS (
  SELECT *, [json_extract_string(totals, '$.' || name) FOR name IN leaf_names] AS leaf FROM texts
), numbers AS (
  SELECT *, [
    if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), text, NULL)::DOUBLE
    FOR text IN leaf
  ] AS number
  FROM leaves
)
SELECT job_id, created_at, updated_at, output,
  number[1] AS records_committed, number[2] AS records_emitted,
  number[3] AS bytes_committed, number[4] AS bytes_emitted,
  valid IS FALSE AS malformed,
  valid IS TRUE AND list_count(leaf) < 4 AS incomplete,
  [leaf_names[i] FOR i IN [1, 2, 3, 4] IF leaf[i] IS NOT NULL AND number[i] IS NULL] AS bad_leaves
FROM numbers
