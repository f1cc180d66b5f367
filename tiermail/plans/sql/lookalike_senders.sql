-- Each text is cut around every character (width 1) and at every gap between two (width 0).
WITH texts AS (SELECT sender AS text FROM strangers UNION SELECT email FROM live_lists),
cuts AS (
    SELECT text, width, substr(text, 1, place) AS head, substr(text, place + width + 1) AS tail
    FROM (
        SELECT *, unnest(generate_series(0, length(text) - width)) AS place
        FROM (SELECT text, unnest([0, 1]) AS width FROM texts)
    )
)
SELECT DISTINCT sender, email AS entry, tier, message_count, malicious
FROM (FROM strangers JOIN cuts ON text = sender) s
JOIN (FROM live_lists JOIN cuts ON text = email) e USING (head, tail)
