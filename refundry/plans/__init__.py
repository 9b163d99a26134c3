"""The audit's business logic, as DataFrame transformations. Jobs connect them to inputs and outputs."""
