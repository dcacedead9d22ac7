SELECT string_agg(chr(point::INTEGER), '')
FROM range(1, 12289) AS points (point)
WHERE regexp_matches(chr(point::INTEGER), '[\s\v\x85\pZ]')
