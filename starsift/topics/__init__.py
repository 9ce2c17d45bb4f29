"""Latent Dirichlet allocation over products, fitted by variational EM."""
