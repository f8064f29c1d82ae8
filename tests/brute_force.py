"""Plain single-process versions of the models and their training, sharing no code with the library."""

import numpy as np

from featurelab.queries.inputs_sql import LINES, RECORDS, utc_date
from tests.helpers import run_sql

ACTIVATIONS = {
    "relu": lambda z: np.maximum(z, 0),
    "sigmoid": lambda z: 1 / (1 + np.exp(-np.clip(z, -700, 700))),
}


def columns(table):
    """An Arrow table as a dict of arrays, with list columns of equal length as matrices."""
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}


def valid_records(data_dir):
    month = (
        f"coalesce(date_trunc('month', {utc_date('updated_at')})::DATE::VARCHAR, '')"
    )
    selected = f'record_id, extract_id, geography, {month} AS "month", x, exited AS y'
    return columns(
        run_sql(
            data_dir,
            f"WITH {RECORDS} SELECT {selected} FROM valid_records ORDER BY record_id",
        )
    )


def valid_lines(data_dir):
    return columns(
        run_sql(
            data_dir,
            f"WITH {LINES} SELECT line_id, x, exited AS y FROM valid_lines ORDER BY line_id",
        )
    )


def standardized(x, over=None):
    over = x if over is None else over
    varies = over.min(axis=0) < over.max(axis=0)
    return np.where(
        varies,
        (x - over.mean(axis=0)) / np.where(varies, over.std(axis=0, ddof=1), 1),
        0,
    )


def saved_weights(data_dir, model):
    """[kernel, bias, kernel, bias, ...] of a model's dense layers."""
    stored = run_sql(
        data_dir,
        f"""SELECT list(weights ORDER BY row_index) AS matrix FROM model_weights
            WHERE model_name = '{model}' GROUP BY layer, param ORDER BY layer, param DESC""",
    )
    return [np.array(matrix) for matrix in stored["matrix"].to_pylist()]


def activations(weights, x):
    """The input and every layer's output; hidden layers are relu and the last is a sigmoid."""
    values = [x]
    for i in range(0, len(weights), 2):
        activation = "sigmoid" if i == len(weights) - 2 else "relu"
        values.append(ACTIVATIONS[activation](values[-1] @ weights[i] + weights[i + 1]))
    return values


def scores(weights, x):
    return activations(weights, x)[-1][:, 0]


def logits(weights, x):
    return (activations(weights, x)[-2] @ weights[-2] + weights[-1])[:, 0]


def logit_of(score):
    return np.log(score) - np.log1p(-score)


def gradients(weights, x, y):
    values, result = activations(weights, x), []
    delta = (values[-1] - y[:, None]) / len(y)
    for layer in reversed(range(len(weights) // 2)):
        result[:0] = [values[layer].T @ delta, delta.sum(axis=0, keepdims=True)]
        delta = delta @ weights[2 * layer].T * (values[layer] > 0)
    return result


def loss(logit, y):
    """The mean cross-entropy. It takes logits because 1 - score loses all digits as a score nears 1."""
    return float(np.logaddexp(0, np.where(y == 1, -logit, logit)).mean())


def metrics(logit, y):
    """n, tp, fp, tn, fn, accuracy, precision, recall, f1 and loss."""
    tp, fp, tn, fn = (
        int(np.sum(((logit > 0) == p) & (y == t)))
        for p, t in [(1, 1), (1, 0), (0, 0), (0, 1)]
    )
    fractions = [
        (tp + tn, len(y)),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    return (
        len(y),
        tp,
        fp,
        tn,
        fn,
        *(a / b if b else None for a, b in fractions),
        loss(logit, y),
    )


def sgd(rate):
    return lambda weights, slopes: [w - rate * g for w, g in zip(weights, slopes)]


def adam(rate):
    moments, steps = {}, []

    def update(weights, slopes):
        steps.append(None)
        moved = []
        for i, (w, g) in enumerate(zip(weights, slopes)):
            m, v = moments.get(i, (0, 0))
            m, v = moments[i] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
            moved.append(
                w
                - rate
                * (m / (1 - 0.9 ** len(steps)))
                / (np.sqrt(v / (1 - 0.999 ** len(steps))) + 1e-7)
            )
        return moved

    return update


def full_batch(weights, x, y, update, epochs=25):
    """The weights before training and after each epoch."""
    history = [weights]
    for _ in range(epochs):
        history.append(update(history[-1], gradients(history[-1], x, y)))
    return history


def averaged_mini_batches(
    weights, x, y, groups, epochs=25, every=1000, size=10, rate=0.01
):
    """The final weights, and (group, iteration, epoch, n, loss) of the logged batches."""
    log = []
    iterations = dict.fromkeys(groups.tolist(), 0)
    for epoch in range(epochs):
        total = [0 * w for w in weights]
        for group in iterations:
            own, places = weights, np.flatnonzero(groups == group)
            for batch in np.split(places, range(size, len(places), size)):
                if iterations[group] % every == 0:
                    log.append(
                        (
                            group,
                            iterations[group],
                            epoch,
                            len(batch),
                            loss(logits(own, x[batch]), y[batch]),
                        )
                    )
                own = sgd(rate)(own, gradients(own, x[batch], y[batch]))
                iterations[group] += 1
            total = [t + len(places) * w for t, w in zip(total, own)]
        weights = [t / len(y) for t in total]
    return weights, log


def weight_cells(weights):
    return [
        (i // 2, "bias" if i % 2 else "kernel", row, column, float(value))
        for i, matrix in enumerate(weights)
        for (row, column), value in np.ndenumerate(matrix)
    ]


def least_logistic_loss(x, y, penalty=0.0):
    """The minimizer (bias last) and the minimum, by many small gradient steps."""
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1] + 1)
    for _ in range(3000):
        w -= (
            design.T @ (ACTIVATIONS["sigmoid"](design @ w) - y) / len(y)
            + 2 * penalty * w
        )
    return w, loss(design @ w, y) + penalty * float(w @ w)


def saved_text_weights(data_dir):
    """[embeddings, head kernel, head bias]."""
    vectors = columns(
        run_sql(data_dir, "SELECT vector FROM token_embeddings ORDER BY token")
    )["vector"]
    return [vectors, *saved_weights(data_dir, "text_bigram")]


def text_examples(table, split):
    """The token lists and labels of one split of a table of valid examples."""
    rows = [row for row in table.to_pylist() if row["split"] == split]
    return [np.array(row["tokens"]) for row in rows], np.array(
        [row["label"] for row in rows]
    )


def text_logits(weights, texts):
    return logits(
        weights[1:], np.array([weights[0][tokens].mean(axis=0) for tokens in texts])
    )


def text_full_batch(weights, texts, y, update, epochs=15):
    """Like `full_batch`, moving every place's whole embedding vector."""
    history = [weights]
    for _ in range(epochs):
        vectors, kernel, _ = weights = history[-1]
        pooled = np.array([vectors[tokens].mean(axis=0) for tokens in texts])
        slope = np.zeros_like(vectors)
        for tokens, error in zip(texts, (scores(weights[1:], pooled) - y) / len(y)):
            np.add.at(slope, tokens, error * kernel[:, 0] / len(tokens))
        history.append(update(weights, [slope, *gradients(weights[1:], pooled, y)]))
    return history
