-- Summary lines grading cannot use, and missing tests per label.
WITH aliases(name, code, title) AS (VALUES ('First Digit (Decimal)', 'd1', 'First Digit (Decimal)'), ('First digit (decimal)', 'd1', 'First Digit (Decimal)'), ('第一位(十进制)', 'd1', 'First Digit (Decimal)'), ('第一位(十进ᑴ)', 'd1', 'First Digit (Decimal)'), ('d1', 'd1', 'First Digit (Decimal)'), ('First Two Digits (Decimal)', 'd12', 'First Two Digits (Decimal)'), ('First two digits (decimal)', 'd12', 'First Two Digits (Decimal)'), ('前两位(十进制)', 'd12', 'First Two Digits (Decimal)'), ('前两位(十进ᑴ)', 'd12', 'First Two Digits (Decimal)'), ('d12', 'd12', 'First Two Digits (Decimal)'), ('First Three Digits (Decimal)', 'd123', 'First Three Digits (Decimal)'), ('First three digits (decimal)', 'd123', 'First Three Digits (Decimal)'), ('前三位(十进制)', 'd123', 'First Three Digits (Decimal)'), ('前三位(十进ᑴ)', 'd123', 'First Three Digits (Decimal)'), ('d123', 'd123', 'First Three Digits (Decimal)'), ('Second Digit (Decimal)', 'd2', 'Second Digit (Decimal)'), ('Second digit (decimal)', 'd2', 'Second Digit (Decimal)'), ('第二位(十进制)', 'd2', 'Second Digit (Decimal)'), ('第二位(十进ᑴ)', 'd2', 'Second Digit (Decimal)'), ('d2', 'd2', 'Second Digit (Decimal)'), ('Third Digit (Decimal)', 'd3', 'Third Digit (Decimal)'), ('Third digit (decimal)', 'd3', 'Third Digit (Decimal)'), ('第三位(十进制)', 'd3', 'Third Digit (Decimal)'), ('第三位(十进ᑴ)', 'd3', 'Third Digit (Decimal)'), ('d3', 'd3', 'Third Digit (Decimal)'), ('First Digit (Octal)', 'oct1', 'First Digit (Octal)'), ('First digit (octal)', 'oct1', 'First Digit (Octal)'), ('第一位(八进制)', 'oct1', 'First Digit (Octal)'), ('第一位(八进ᑴ)', 'oct1', 'First Digit (Octal)'), ('oct1', 'oct1', 'First Digit (Octal)'), ('First Digit (Hexadecimal)', 'hex1', 'First Digit (Hexadecimal)'), ('First digit (hexadecimal)', 'hex1', 'First Digit (Hexadecimal)'), ('第一位(十六进制)', 'hex1', 'First Digit (Hexadecimal)'), ('第一位(十六进ᑴ)', 'hex1', 'First Digit (Hexadecimal)'), ('hex1', 'hex1', 'First Digit (Hexadecimal)')),
titles(code, title) AS (VALUES ('d1', 'First Digit (Decimal)'), ('d12', 'First Two Digits (Decimal)'), ('d123', 'First Three Digits (Decimal)'), ('d2', 'Second Digit (Decimal)'), ('d3', 'Third Digit (Decimal)'), ('oct1', 'First Digit (Octal)'), ('hex1', 'First Digit (Hexadecimal)')),
l AS (SELECT s.*, a.code, CASE WHEN regexp_full_match(trim(mad), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mad) AS DOUBLE) END AS value FROM mad_summary s LEFT JOIN aliases a ON a.name = trim(s.dimension)),
pv AS (SELECT label, code, count(DISTINCT value) AS nv FROM l WHERE code IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
r AS (SELECT l.*, CASE WHEN l.code IS NULL THEN 'unknown_dimension' WHEN l.value IS NULL THEN 'bad_mad' WHEN pv.nv > 1 THEN 'conflict' END AS reason
      FROM l LEFT JOIN pv ON pv.label = l.label AND pv.code = l.code),
rep AS (SELECT label, dimension, mad, 'repeat' AS reason FROM (
          SELECT *, row_number() OVER (PARTITION BY label, dimension, mad, n, chi_stat) AS rn FROM r WHERE reason IS NULL) x WHERE rn > 1),
present AS (SELECT DISTINCT label, code FROM l WHERE code IS NOT NULL),
labels AS (SELECT DISTINCT label FROM present)
SELECT label, dimension, mad, reason FROM r WHERE reason IS NOT NULL
UNION ALL SELECT label, dimension, mad, reason FROM rep
UNION ALL SELECT lb.label, t.title, CAST(NULL AS VARCHAR), 'missing_dimension' FROM labels lb CROSS JOIN titles t
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.label = lb.label AND p.code = t.code)
