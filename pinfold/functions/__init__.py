"""Column expressions for domain-specific formats: locators, recipes, package files and logs."""
