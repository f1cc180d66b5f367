SELECT message_id, tier, banner_title, classification FROM triaged
