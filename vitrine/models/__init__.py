"""Models trained on the shop's tables for marketing and the governance audit."""
