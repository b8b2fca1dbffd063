"""Model definitions: the affine word vector map, the two LSTM networks, and the training schedule."""
