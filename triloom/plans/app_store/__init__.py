"""Apps with their categories, benefits, pricing plans and plan features."""
