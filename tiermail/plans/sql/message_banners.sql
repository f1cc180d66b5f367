SELECT message_id, tier, banner_title, banner_body, 'informational' AS severity
FROM triaged
WHERE tier IS NOT NULL
