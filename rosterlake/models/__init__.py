"""Statistical models of staffing and quality: trends, peer groups, risk and forecasts."""
