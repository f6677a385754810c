"""A small causal self-attention language model in NumPy, with backpropagation and an optimizer.

Documents are concatenated into a token stream, separated by one context length of end-of-sequence
(EOS) tokens. The stream is read in sliding windows of two context lengths with 50% overlap. Only
the second half of a window is scored, and a causal mask limits each position to exactly one context
length ending at itself. Each token is therefore scored once with a full context, independently of
window alignment and neighbouring documents.

The network has one attention head with a learned relative position bias, and one hidden layer. It
predicts the *class* of the next token; corpus counts give the token's probability within its class.
This class-based softmax is small, and probabilities still sum to one over the whole vocabulary.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from larder.llm.arrays import Rows

BATCH_TOKENS = 2048
# Clipping logits keeps exp() numerically stable without computing each row's maximum.
_MAX_LOGIT = 30.0
_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions, with defaults chosen for speed. ``embeddings`` defaults to one per id."""

    context: int = 8
    width: int = 16
    hidden: int = 16
    classes: int = 32
    embeddings: int | None = None

    def for_ids(self, count: int) -> "ModelShape":
        """Return a copy with ``embeddings`` defaulting to the vocabulary size ``count``."""
        return replace(self, embeddings=self.embeddings or count)

    @property
    def tensors(self) -> dict[str, tuple[int, ...]]:
        """The shape of each weight tensor, by name.

        Embeddings serve as keys and values: with one head, the other matrices absorb the key and
        value projections.
        """
        return {
            "embedding": (self.embeddings, self.width),
            "query": (self.width, self.width),
            "distance_bias": (self.context,),
            "from_token": (self.width, self.hidden),
            "from_context": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
        }

    def initial_weights(self) -> np.ndarray:
        size = sum(map(math.prod, self.tensors.values()))
        return (
            np.random.default_rng(0)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        views = {}
        for name, shape in self.tensors.items():
            views[name], flat = (
                flat[: math.prod(shape)].reshape(shape),
                flat[math.prod(shape) :],
            )
        return views


@dataclass(frozen=True)
class Vocabulary:
    """Embedding index, class and within-class log probability per token id. The last id is EOS."""

    embedding: np.ndarray
    token_class: np.ndarray
    log_share: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, shape: ModelShape) -> "Vocabulary":
        """Assign embeddings by frequency rank and bin tokens into roughly equal-frequency classes."""
        shape = shape.for_ids(len(counts))
        smoothed = counts + 0.5
        ids_by_frequency = np.argsort(-counts, kind="stable")
        rank = np.argsort(ids_by_frequency)
        cumulative = np.cumsum(smoothed[ids_by_frequency])
        class_starts = [0]
        for n_remaining in range(shape.classes, 1, -1):
            assigned = cumulative[class_starts[-1] - 1] if class_starts[-1] else 0
            split = np.searchsorted(
                cumulative,
                assigned + (cumulative[-1] - assigned) / n_remaining,
                "right",
            )
            class_starts.append(
                min(max(split, class_starts[-1] + 1), len(counts) - n_remaining + 1)
            )
        token_class = np.searchsorted(class_starts, rank, "right") - 1
        within_class_probs = smoothed / np.bincount(token_class, smoothed)[token_class]
        return cls(
            np.minimum(rank, shape.embeddings - 1),
            token_class,
            np.log(within_class_probs),
        )

    @property
    def end(self) -> int:
        return len(self.embedding) - 1


class _Activations(NamedTuple):
    rows: np.ndarray
    tokens: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    shape: ModelShape
    vocabulary: Vocabulary
    weights: np.ndarray

    def log10_probabilities(self, documents: Rows) -> np.ndarray:
        """Return the log10 probability of each document's tokens followed by EOS."""
        stream, loss_mask, starts = self._lay_out(documents)
        log_probs = self.vocabulary.log_share.take(stream)
        for input_slice, target_slice in self._batches(len(stream)):
            acts = self._forward(stream[input_slice])
            log_probs[target_slice] += np.log(
                acts.odds.take(acts.targets) / _row_sums(acts.odds, 1).ravel()
            )
        log_probs[~loss_mask] = 0
        return np.add.reduceat(log_probs, starts) / np.log(10)

    def trained_on(self, chunks: Iterable[Rows], rate: float) -> tuple[np.ndarray, int]:
        """Train a copy of the model for one epoch with Adam; return its weights and token count.

        Each step updates only the embeddings used by its batch, so large vocabularies stay cheap.
        """
        model = AttentionModel(self.shape, self.vocabulary, self.weights.copy())
        state = [model.weights, *np.zeros((2, len(self.weights)), self.weights.dtype)]
        embedding_tables = [self.shape.views(flat)["embedding"] for flat in state]
        dense_state = [flat[embedding_tables[0].size :] for flat in state]
        # View each embedding as a single void scalar so that put() writes whole rows.
        row_dtype = np.dtype((np.void, embedding_tables[0][0].nbytes))
        step, n_tokens = 0, 0
        for documents in chunks:
            stream, loss_mask, _ = self._lay_out(documents)
            n_tokens += np.count_nonzero(loss_mask)
            for input_slice, target_slice in self._batches(len(stream)):
                active_rows = self._embeddings_read(stream[input_slice])
                gradient = model._gradient(
                    stream[input_slice], loss_mask[target_slice], active_rows
                )
                step += 1
                sparse_state = [
                    table.take(active_rows, axis=0).ravel()
                    for table in embedding_tables
                ]
                _adam_step(*sparse_state, gradient[: len(sparse_state[0])], rate, step)
                _adam_step(*dense_state, gradient[len(sparse_state[0]) :], rate, step)
                for table, updated_rows in zip(embedding_tables, sparse_state):
                    table.view(row_dtype).put(active_rows, updated_rows.view(row_dtype))
        return model.weights, n_tokens

    def _embeddings_read(self, ids: np.ndarray) -> np.ndarray:
        is_active = np.zeros(self.shape.embeddings, bool)
        is_active[self.vocabulary.embedding.take(ids[:-1])] = True
        return np.flatnonzero(is_active)

    def _lay_out(self, documents: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate documents and return the token stream, loss mask and document offsets."""
        context_len = self.shape.context
        eos_id = self.vocabulary.end
        separator = np.full(context_len, eos_id)
        padding = np.full(-len(documents.values) % context_len, eos_id)
        segments = (segment for ids in documents.each() for segment in (ids, separator))
        stream = np.concatenate([[eos_id], separator, *segments, padding])
        starts = (
            1
            + documents.bounds[:-1]
            + context_len * np.arange(1, len(documents.bounds))
        )
        loss_mask = stream != eos_id
        loss_mask[starts + documents.sizes] = True
        return stream, loss_mask, starts

    def _batches(self, length: int) -> Iterator[tuple[slice, slice]]:
        """Yield the input and target slices of the stream for each batch."""
        context_len = self.shape.context
        batch_size = max(BATCH_TOKENS // context_len, 1) * context_len
        for start in range(context_len + 1, length, batch_size):
            yield slice(start - context_len - 1, start + batch_size), slice(
                start, start + batch_size
            )

    @cached_property
    def _tensors(self) -> dict[str, np.ndarray]:
        return self.shape.views(self.weights)

    @cached_property
    def _mask(self) -> np.ndarray:
        """The causal sliding-window attention mask, with one row per scored position."""
        context_len = self.shape.context
        return np.tri(context_len, 2 * context_len, context_len, bool) & ~np.tri(
            context_len, 2 * context_len, 0, bool
        )

    @cached_property
    def _distances(self) -> np.ndarray:
        context_len = self.shape.context
        return (
            np.arange(context_len, 2 * context_len)[:, None]
            - np.arange(2 * context_len)
        ) * self._mask

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        """Each embedding's flat indices into the embedding table viewed as pairs of weights."""
        return np.arange(self._tensors["embedding"].size // 2).reshape(
            self.shape.embeddings, -1
        )

    def _forward(self, ids: np.ndarray) -> _Activations:
        """Run the forward pass and return its activations.

        Transposed operands are copied because small matmuls on them are three times slower.
        """
        weights = self._tensors
        context_len = self.shape.context
        width = self.shape.width
        rows = self.vocabulary.embedding.take(ids[:-1])
        embedded = weights["embedding"].take(rows, axis=0)
        tokens = embedded[context_len:]
        values = _sliding_windows(embedded, context_len)
        keys = _sliding_windows(np.asfortranarray(embedded), context_len).swapaxes(1, 2)
        queries = (tokens @ weights["query"]).reshape(-1, context_len, width)

        attention = _exponentiate(queries @ keys)
        attention *= np.exp(weights["distance_bias"])[self._distances] * self._mask
        attention /= _row_sums(attention, 2 * context_len)
        context = (attention @ values).reshape(-1, width)

        hidden = tokens @ weights["from_token"]
        hidden += context @ weights["from_context"]
        exp_logits = _exponentiate(np.tanh(hidden, out=hidden) @ weights["output"])
        targets = self.vocabulary.token_class.take(ids[context_len + 1 :])
        targets += np.arange(0, exp_logits.size, self.shape.classes)
        return _Activations(
            rows,
            tokens,
            keys,
            values,
            queries,
            attention,
            context,
            hidden,
            exp_logits,
            targets,
        )

    def _gradient(
        self,
        ids: np.ndarray,
        loss_mask: np.ndarray,
        active_rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood of the tokens in ``loss_mask``.

        ``d_x`` is the gradient with respect to ``x``. If ``active_rows`` is given, all other
        embedding rows, whose gradient is zero, are omitted. Activations are overwritten in place
        once they are no longer needed, so that a batch stays in the CPU cache.
        """
        context_len = self.shape.context
        width = self.shape.width
        acts = self._forward(ids)
        active_rows = (
            np.arange(self.shape.embeddings) if active_rows is None else active_rows
        )
        row_map = np.empty(self.shape.embeddings, np.int32)
        row_map[active_rows] = np.arange(len(active_rows))
        flat = np.zeros(
            len(self.weights) - (len(row_map) - len(active_rows)) * width,
            self.weights.dtype,
        )
        gradient = replace(self.shape, embeddings=len(active_rows)).views(flat)

        def backprop_linear(
            name: str, inputs: np.ndarray, d_outputs: np.ndarray
        ) -> np.ndarray:
            np.matmul(inputs.T, d_outputs, out=gradient[name])
            return d_outputs @ self._tensors[name].T.copy()

        # The logit gradient is d_logits_scaled / normalizer; the division is done on smaller arrays.
        normalizer = _row_sums(acts.odds, self.shape.hidden)
        d_logits_scaled = acts.odds
        d_logits_scaled.ravel()[acts.targets] -= normalizer[:, 0]
        d_logits_scaled[~loss_mask] = 0
        d_hidden = backprop_linear("output", acts.hidden / normalizer, d_logits_scaled)
        d_hidden /= normalizer
        d_hidden *= np.subtract(
            1, np.square(acts.hidden, out=acts.hidden), out=acts.hidden
        )

        d_context = backprop_linear("from_context", acts.context, d_hidden).reshape(
            -1, context_len, width
        )
        d_scores = d_context @ acts.keys
        d_scores -= _row_sums(d_scores * acts.attention, 2 * context_len)
        d_scores *= acts.attention
        gradient["distance_bias"][:] = np.bincount(
            self._distances.ravel(), d_scores.sum(0).ravel()
        )
        d_windows = acts.attention.swapaxes(1, 2) @ d_context
        d_windows += d_scores.swapaxes(1, 2) @ acts.queries
        d_queries = np.matmul(d_scores, acts.values, out=acts.queries).reshape(
            -1, width
        )
        d_tokens = backprop_linear("from_token", acts.tokens, d_hidden)
        d_tokens += backprop_linear("query", acts.tokens, d_queries)

        d_embedded = np.zeros((len(d_windows) + 1, context_len, width), flat.dtype)
        np.add(
            d_windows[:, context_len:],
            d_tokens.reshape(-1, context_len, width),
            out=d_embedded[1:],
        )
        d_embedded[:-1] += d_windows[:, :context_len]
        # View the gradients as complex numbers to scatter-add two values at a time.
        pair_dtype = np.promote_types(flat.dtype, np.complex64)
        indices = self._embedding_cells.take(row_map.take(acts.rows), axis=0).ravel()
        np.add.at(
            gradient["embedding"].view(pair_dtype).ravel(),
            indices,
            d_embedded.view(pair_dtype).ravel(),
        )
        return flat


def _adam_step(
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    rate: float,
    step: int,
) -> None:
    """Update the weights and unnormalized Adam moments in place, overwriting ``gradient``."""
    beta1, beta2 = _ADAM_DECAYS
    # This epsilon keeps the moments of weights with zero gradient from becoming subnormal.
    gradient += 1e-15
    first_moment *= beta1
    first_moment += gradient
    second_moment *= beta2
    second_moment += np.square(gradient, out=gradient)
    step_size = rate * (1 - beta1) / (1 - beta1**step)
    step_size *= math.sqrt((1 - beta2**step) / (1 - beta2))
    weights -= step_size * first_moment / np.sqrt(second_moment + 1e-2)


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _sliding_windows(values: np.ndarray, step: int) -> np.ndarray:
    """Return a strided view of windows of ``2 * step`` rows, starting every ``step`` rows."""
    shape = (len(values) // step - 1, 2 * step, values.shape[1])
    strides = (step * values.strides[0], *values.strides)
    return np.ndarray(shape, values.dtype, values.ravel("K"), strides=strides)


def _row_sums(values: np.ndarray, repeats: int) -> np.ndarray:
    """Return each row's sum ``repeats`` times. For short rows, a matmul with ones is fastest."""
    *batch_dims, length = values.shape
    ones = np.ones((length, repeats), values.dtype)
    return (values.reshape(-1, length) @ ones).reshape(*batch_dims, repeats)
