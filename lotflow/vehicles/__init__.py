"""VIN decoding, vehicle validation, and vehicle and lien history."""
