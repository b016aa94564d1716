"""Three analyses built on the operators: stock return patterns, card fraud, and film adaptations of video games."""
