"""Jobs of (spark, data_dir): each reads the standard tables of a data folder, runs operators and stores what the job stores."""
