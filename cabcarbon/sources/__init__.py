"""Reading trip files and the emission-factor lookup, and writing results."""
