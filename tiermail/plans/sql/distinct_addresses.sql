SELECT tier, email FROM exported
