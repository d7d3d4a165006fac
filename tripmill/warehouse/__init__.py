"""Jobs that build, test and maintain the star schema."""
