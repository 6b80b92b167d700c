"""Models trained on cleaned, typed trip records. Training and scoring both run as Spark jobs over the full dataset."""
