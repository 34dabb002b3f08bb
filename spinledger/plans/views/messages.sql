-- Each record with its key as text, and its value as JSON if that is strict UTF-8 JSON.
-- DuckDB also takes NaN, Infinity and trailing commas, so these are looked for outside strings.
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) AND NOT regexp_matches(
                regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN text::JSON END AS doc
FROM (SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS text FROM round_log)
