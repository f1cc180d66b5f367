WITH pieces AS (
    SELECT email AS entry, tier, unnest(regexp_split_to_array(email, '[,;<> \t\r\n]')) AS piece
    FROM live_lists
)
SELECT DISTINCT sender, entry, tier, message_count
FROM strangers
JOIN pieces ON regexp_replace(sender, '\+[^@]*@', '@') = regexp_replace(piece, '\+[^@]*@', '@')
WHERE len(string_split(sender, '@')) = 2 AND len(string_split(piece, '@')) = 2
