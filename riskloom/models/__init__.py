"""Train default-risk classifiers with MLlib, and persist, apply and explain them."""
