"""Pipeline steps that validate, write and log, and the daily refresh that orchestrates them."""
