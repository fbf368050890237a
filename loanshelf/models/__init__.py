"""Predictive models trained on loan history. Each trains on data before a cutoff date, leaving later data as a holdout."""
