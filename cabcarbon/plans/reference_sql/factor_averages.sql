SELECT cab_color, matched_mean, overall_mean FROM averages
