"""Fixed-schema readers for the inputs: billing lines, the account roster, saved provider responses and offers."""
