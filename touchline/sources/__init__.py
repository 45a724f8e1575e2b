"""Reading feeds, landing files and writing tables."""
