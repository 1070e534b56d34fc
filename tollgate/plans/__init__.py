"""The jobs of the flow and the chain that runs them against storage."""
