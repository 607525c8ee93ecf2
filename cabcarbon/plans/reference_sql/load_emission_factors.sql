SELECT vehicle_type, co2_grams_per_mile FROM factors
