SELECT cab_color, gpm AS co2_grams_per_mile FROM pattern
