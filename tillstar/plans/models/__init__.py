"""The layers from staging to the marts: bronze, silver, customer history, star schema."""
