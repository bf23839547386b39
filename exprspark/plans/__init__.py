"""Jobs of the cohort pipeline, each a function of a session and a cohort folder."""
