"""Reading input tables, shaping record tables, writing results and models."""
