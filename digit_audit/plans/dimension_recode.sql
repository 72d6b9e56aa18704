-- Each raw dimension spelling and the test it names.
WITH aliases(name, code, title) AS (VALUES ('First Digit (Decimal)', 'd1', 'First Digit (Decimal)'), ('First digit (decimal)', 'd1', 'First Digit (Decimal)'), ('第一位(十进制)', 'd1', 'First Digit (Decimal)'), ('第一位(十进ᑴ)', 'd1', 'First Digit (Decimal)'), ('d1', 'd1', 'First Digit (Decimal)'), ('First Two Digits (Decimal)', 'd12', 'First Two Digits (Decimal)'), ('First two digits (decimal)', 'd12', 'First Two Digits (Decimal)'), ('前两位(十进制)', 'd12', 'First Two Digits (Decimal)'), ('前两位(十进ᑴ)', 'd12', 'First Two Digits (Decimal)'), ('d12', 'd12', 'First Two Digits (Decimal)'), ('First Three Digits (Decimal)', 'd123', 'First Three Digits (Decimal)'), ('First three digits (decimal)', 'd123', 'First Three Digits (Decimal)'), ('前三位(十进制)', 'd123', 'First Three Digits (Decimal)'), ('前三位(十进ᑴ)', 'd123', 'First Three Digits (Decimal)'), ('d123', 'd123', 'First Three Digits (Decimal)'), ('Second Digit (Decimal)', 'd2', 'Second Digit (Decimal)'), ('Second digit (decimal)', 'd2', 'Second Digit (Decimal)'), ('第二位(十进制)', 'd2', 'Second Digit (Decimal)'), ('第二位(十进ᑴ)', 'd2', 'Second Digit (Decimal)'), ('d2', 'd2', 'Second Digit (Decimal)'), ('Third Digit (Decimal)', 'd3', 'Third Digit (Decimal)'), ('Third digit (decimal)', 'd3', 'Third Digit (Decimal)'), ('第三位(十进制)', 'd3', 'Third Digit (Decimal)'), ('第三位(十进ᑴ)', 'd3', 'Third Digit (Decimal)'), ('d3', 'd3', 'Third Digit (Decimal)'), ('First Digit (Octal)', 'oct1', 'First Digit (Octal)'), ('First digit (octal)', 'oct1', 'First Digit (Octal)'), ('第一位(八进制)', 'oct1', 'First Digit (Octal)'), ('第一位(八进ᑴ)', 'oct1', 'First Digit (Octal)'), ('oct1', 'oct1', 'First Digit (Octal)'), ('First Digit (Hexadecimal)', 'hex1', 'First Digit (Hexadecimal)'), ('First digit (hexadecimal)', 'hex1', 'First Digit (Hexadecimal)'), ('第一位(十六进制)', 'hex1', 'First Digit (Hexadecimal)'), ('第一位(十六进ᑴ)', 'hex1', 'First Digit (Hexadecimal)'), ('hex1', 'hex1', 'First Digit (Hexadecimal)'))
SELECT r.dimension AS raw_dimension, a.code, coalesce(a.title, r.dimension) AS dimension
FROM (SELECT DISTINCT dimension FROM mad_summary) r LEFT JOIN aliases a ON a.name = trim(r.dimension)
