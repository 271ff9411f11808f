-- Stat lines whose minutes text is present, not blank, and not a number.
SELECT id, source_file, "min" AS min_text
FROM stat_lines
WHERE "min" IS NOT NULL
  AND regexp_replace("min", '^\s+|\s+$', '', 'g') <> ''
  AND NOT regexp_matches(regexp_replace("min", '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
